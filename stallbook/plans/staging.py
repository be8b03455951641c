"""Staging: enforce each feed's declared types, length limits and primary key."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from stallbook.operators.joins import find_hot_keys, is_broadcastable
from stallbook.operators.keys import ascending, first_per_key, reject_duplicate_keys
from stallbook.operators.rules import null_key, refuse, too_long
from stallbook.operators.sieve import resolve_duplicate_keys
from stallbook.schema import DECLARATIONS, FEEDS, REASON, Field, Table
from stallbook.session import run_concurrently
from stallbook.sources import catalog
from stallbook.sources.csv import (
    BlankPolicy,
    delivery_fingerprint,
    feed_records,
    find_landing_table,
    read_delivery,
    read_records,
    filter_well_formed,
)
from stallbook.sources.csv_files import FILE_PROBLEMS, file_problems
from stallbook.sources.export import read_export
from stallbook.sources.files import digest
from stallbook.sources.store import Store

StagedFeedReader = Callable[[Table], DataFrame]
"""A function that returns the staged rows of a feed."""

QUARANTINE = Table(
    "quarantine",
    (
        Field("record_id", "bigint"),
        Field("feed"),
        Field("file_name"),
        Field("record_no", "int"),
        Field(REASON),
        Field("record_text"),
    ),
)
STAGING_TABLES = (*FEEDS, QUARANTINE)
QUARANTINE_REASONS = ("ragged", "unparsable", "too_long", "null_key", "repeated_key")

_log = logging.getLogger(__name__)


def fitting(rows: DataFrame, feed: Table) -> DataFrame:
    """Return the rows with a non-null key and strings within the declared length limits."""
    return rows.filter(f"NOT ({too_long(feed)} OR {null_key(feed)})")


def stage(rows: DataFrame, feed: Table) -> DataFrame:
    """Drop invalid rows and deduplicate by key, keeping the first as sorted by non-key columns."""
    rows = fitting(rows, feed).select(*feed.columns)
    return first_per_key(rows, feed.key, ascending(feed.values)) if feed.key else rows


def stage_materialized(rows: DataFrame, feed: Table) -> DataFrame:
    """Like `stage`, for inputs that are cheap to rescan. Large ones shuffle only duplicate keys."""
    if not feed.key or is_broadcastable(rows):
        return stage(rows, feed)
    valid_df = fitting(rows, feed).select(*feed.columns)
    return resolve_duplicate_keys(valid_df, feed.key, partial(stage, feed=feed))


def staged_export(spark: SparkSession, input_dir: str, feed: Table) -> DataFrame:
    """Read a feed from the typed export and apply the staging rules."""
    return stage_materialized(read_export(spark, input_dir, feed), feed)


def staged_delivery(
    spark: SparkSession, input_dir: str, feed: Table, blanks: BlankPolicy = "zero"
) -> DataFrame:
    """Read a feed from a CSV delivery and apply the staging rules, without quarantining rejects."""
    return stage(
        filter_well_formed(read_delivery(spark, input_dir, feed, blanks)), feed
    )


def open_staging(spark: SparkSession, location: str) -> Store:
    """Open the store of a delivery that has been staged and not yet dropped."""
    staging = Store(spark, location)
    if not _has_all_feeds(staging):
        raise FileNotFoundError(f"No delivery is staged at {location}")
    return staging


def staged_feed_reader(staging: Store) -> StagedFeedReader:
    """Return a function that reads a feed from the staging store."""
    return lambda feed: staging.read(feed.name)


def reject_malformed(parsed_df: DataFrame) -> DataFrame:
    """Mark records as rejected if they have the wrong field count or fail to parse."""
    return refuse(parsed_df, {"ragged": "ragged", "unparsable": "unparsable"})


def validate_records(
    records: DataFrame, feed: Table, blanks: BlankPolicy = "zero"
) -> DataFrame:
    """Parse a feed's records, accept those `stage` would keep and reject the rest with a reason."""
    # Spark does not push filters below a sample, so filter out the other feeds first.
    records = records.filter(col("feed") == feed.name)
    parse = partial(feed_records, feed=feed, blanks=blanks)
    rejection_rules = {"too_long": too_long(feed), "null_key": null_key(feed)}
    validated_df = refuse(reject_malformed(parse(records)), rejection_rules)
    if not feed.key:
        return validated_df
    # Plain files have no record IDs, so file name and record number act as tiebreakers.
    order = ascending([*feed.values, "record_id", "file_name", "record_no"])
    return reject_duplicate_keys(
        validated_df, feed.key, order, find_hot_keys(records, feed.key, prepare=parse)
    )


def store_records(store: Store, feed: Table, screened: DataFrame) -> None:
    """Append valid records to the feed's table and quarantine rejected ones as raw text."""
    text_if_rejected = expr(f"if({REASON} IS NULL, NULL, record_text)")
    output_df = screened.withColumn("record_text", text_if_rejected)
    store.append_screened(
        feed.name, QUARANTINE.name, output_df.select(*feed.columns, *QUARANTINE.columns)
    )


def compute_delivery_id(
    spark: SparkSession, input_dir: str, blanks: BlankPolicy = "zero"
) -> str:
    """Hash the input fingerprint, blank policy and schema declarations into a delivery ID."""
    return digest(f"{delivery_fingerprint(spark, input_dir)} {blanks} {DECLARATIONS}")


def stage_delivery(
    spark: SparkSession, input_dir: str, location: str, blanks: BlankPolicy = "zero"
) -> Store:
    """Atomically publish a delivery at `location` as nine staging tables and a quarantine table.

    Previously staged data is overwritten. A delivery that is already staged is not reread.
    Plain files that match no feed or multiple feeds, and feeds without a file, are logged and
    recorded in the `file_problems` table.
    """
    staging = Store(spark, location)
    delivery_id = compute_delivery_id(spark, input_dir, blanks)
    if staging.notes.get("source") != delivery_id or not _has_all_feeds(staging):
        stage_feeds(staging, input_dir, FEEDS, blanks)
        _check_files(staging, input_dir)
        staging.publish(source=delivery_id)
    return staging


def stage_feeds(
    staging: Store, input_dir: str, feeds: Sequence[Table], blanks: BlankPolicy = "zero"
) -> None:
    """Write staging tables for the given feeds of a delivery, without publishing them."""
    tables = (*feeds, QUARANTINE)
    staging.create(*tables)
    staging.clear(*(table.name for table in tables))

    def load_feed(records: DataFrame, feed: Table) -> None:
        store_records(staging, feed, validate_records(records, feed, blanks))

    # Partition the delivery by feed in one pass, so that each feed reads only its own records.
    predicate = col("feed").isin([feed.name for feed in feeds])
    with staging.scratch(
        read_records(staging.spark, input_dir).filter(predicate), "feed"
    ) as raw_df:
        run_concurrently(
            staging.spark, [partial(load_feed, raw_df, feed) for feed in feeds]
        )


def load_staging(
    spark: SparkSession,
    input_dir: str,
    database: str,
    location: str | None = None,
    blanks: BlankPolicy = "zero",
) -> Store:
    """Stage a delivery and register its tables in `database` for SQL access.

    Files are written to `location`, by default a directory under `spark.sql.warehouse.dir`.
    """
    location = location or catalog.default_location(spark, database)
    catalog.validate_database_name(database)
    create_tables = partial(
        catalog.create_tables, Store(spark, location), database, STAGING_TABLES
    )
    load = partial(stage_delivery, spark, input_dir, location, blanks)
    _, staging = run_concurrently(spark, [create_tables, load])
    catalog.register_tables(staging, database, STAGING_TABLES)
    return staging


def drop_staging(staging: Store, database: str | None = None) -> None:
    """Drop any existing staging tables, keeping the quarantine table and the input files."""
    if database:
        catalog.drop_tables(staging.spark, database, FEEDS)
    if any(feed.name in staging for feed in FEEDS):
        staging.drop(*(feed.name for feed in FEEDS))


def staging_account(staging: Store) -> DataFrame:
    """Count each feed's records by outcome, based on the written tables."""
    staged_dfs = [
        staging.read(feed.name).selectExpr(
            f"'{feed.name}' AS feed", f"'staged' AS {REASON}"
        )
        for feed in FEEDS
    ]
    names = ", ".join(f"'{feed.name}'" for feed in FEEDS)
    placeholder_df = staging.spark.sql(
        f"SELECT explode(array({names})) AS feed, NULL AS {REASON}"
    )
    quarantined_df = staging.read(QUARANTINE.name).select("feed", REASON)
    return (
        reduce(DataFrame.unionByName, [*staged_dfs, quarantined_df, placeholder_df])
        .groupBy("feed")
        .agg(
            F.count(REASON).alias("records"),
            *(
                expr(f"count_if({REASON} = '{outcome}') AS {outcome}")
                for outcome in (*QUARANTINE_REASONS, "staged")
            ),
        )
    )


def record_audit_trail(staging: Store) -> DataFrame:
    """Return each record's feed, file, position and outcome, plus its raw text if quarantined."""
    lineage = ["feed", "file_name", "record_no"]
    df = staging.read(QUARANTINE.name).selectExpr(
        *lineage, f"{REASON} AS outcome", "record_text"
    )
    # Staging table files store lineage columns alongside the declared columns.
    if paths := [path for feed in FEEDS for path in staging.paths(feed.name)]:
        staged_df = staging.spark.read.schema(QUARANTINE.ddl).parquet(*paths)
        df = df.union(staged_df.selectExpr(*lineage, "'staged'", "NULL"))
    return df


def feeds_without_files(staging: Store) -> set[str]:
    problems = staging.read(FILE_PROBLEMS.name).filter("problem = 'missing'")
    return {row.feed for row in problems.collect()}


def _check_files(staging: Store, input_dir: str) -> None:
    staging.create(FILE_PROBLEMS)
    staging.clear(FILE_PROBLEMS.name)
    if not find_landing_table(staging.spark, input_dir):
        problems = staging.append(
            FILE_PROBLEMS.name, file_problems(staging.spark, input_dir)
        )
        summary_df = problems.groupBy("problem").agg(
            F.count("*"), F.min(coalesce("file_name", "feed"))
        )
        for problem, count, example in summary_df.collect():
            _log.warning(
                "%s has %d %s file(s), such as %s", input_dir, count, problem, example
            )


def _has_all_feeds(staging: Store) -> bool:
    return all(feed.name in staging for feed in FEEDS)
