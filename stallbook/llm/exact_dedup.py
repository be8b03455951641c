"""Exact deduplication of a growing directory of Parquet documents using stateful streaming.

For every digest seen, the on-disk state store holds the ID and locator (file and row index) of the
first document with that digest. State never expires and contains no text. When a digest recurs,
both texts are fetched by locator and compared in full, so the result is correct even if there are
hash collisions.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to a single
space. Everything uses the DataFrame API; no documents are processed in Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    isnull,
    lit,
    regexp_replace,
    sha2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stallbook.operators.joins import broadcast_if_small, find_hot_keys, salted_join
from stallbook.session import ROCKSDB_STATE_SETTINGS, scratch_folder, settings, stored
from stallbook.sources.store import Store

OCCURRENCES_TABLE = "sightings"

_LOCATOR_COLUMNS = ["file", "row"]


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space, treating null as an empty string."""
    # The pattern skips single spaces, by far the most common case, as they need no replacement.
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def start_dedup(
    spark: SparkSession,
    source: str,
    location: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Stream documents from `source`, recording an occurrence for each in the store at `location`.

    An occurrence holds the document's ID, locator and digest, the `first_id` seen with that digest,
    and `is_copy`, which is true for any other row with the same text as that first document. On a
    hash collision, the row's normalised text is stored in `variant` instead.

    The stream triggers every `interval` if given, and otherwise stops after processing all
    available data. It resumes from its checkpoint on restart. Source files must stay in place,
    since later duplicates are verified against them.
    """
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    incoming_df = (
        _with_locator(reader.parquet(_to_glob_pattern(source))).select(
            digest(normalise_whitespace(col("text"))).alias("digest"),
            "doc_id",
            *_LOCATOR_COLUMNS,
        )
        # Both branches below reuse this shuffle of a few small columns, so each text is hashed once.
        .repartition(*_LOCATOR_COLUMNS)
    )
    # A later document must not overwrite a state entry. Logged batch timestamps ensure this within
    # a run. Runs are ordered by the batch ID they resume after, since their clocks may differ.
    run_order = (
        lit(Store(spark, location).notes.get("batch", -1)).cast("long").alias("run")
    )
    first_seen = F.min(struct(run_order, "since", "doc_id", *_LOCATOR_COLUMNS)).alias(
        "first"
    )
    state_df = (
        incoming_df.withColumn("since", current_timestamp())
        .groupBy("digest")
        .agg(first_seen)
    )
    writer = (
        state_df.unionByName(incoming_df, allowMissingColumns=True)
        .writeStream.outputMode("update")
        .foreachBatch(partial(_publish_batch, location=location, schema=schema))
        .option("checkpointLocation", f"{location}/_progress")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with settings(spark, ROCKSDB_STATE_SETTINGS):
        return writer.start()


def duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, digest, file and row for each document seen so far.

    Exactly one row is kept per group of equal texts: the one with the smallest ID, regardless of
    arrival order. Null IDs sort last, and ties are broken by file and then row.
    """
    occurrences_df = Store(spark, location).read(OCCURRENCES_TABLE)
    # The prefix distinguishes an empty variant from a null one.
    occurrences_df = occurrences_df.withColumn(
        "variant", expr("coalesce('=' || variant, '')")
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *_LOCATOR_COLUMNS)
    group_keys = ["digest", "variant"]
    groups_df = occurrences_df.groupBy(group_keys).agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    return salted_join(
        occurrences_df, groups_df, group_keys, find_hot_keys(occurrences_df, group_keys)
    ).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        expr("file = keeper.file AND row = keeper.row AS kept"),
        "digest",
        *_LOCATOR_COLUMNS,
    )


def find_duplicates(spark: SparkSession, source: str, batches: int = 3) -> DataFrame:
    """Stream the current contents of `source` with fresh state and return its `duplicate_groups`.

    Files are processed in at most `batches` micro-batches, which never affects the result. More
    batches mean smaller state commits, but each rereads earlier files to verify its digest matches.

    Null text equals empty text, repeated rows count as duplicates, and only the `doc_id` and `text`
    columns are read. An empty table returns no rows.
    """
    location = scratch_folder(spark, "dedup")
    files_per_batch = math.ceil(len(spark.read.parquet(source).inputFiles()) / batches)
    start_dedup(
        spark, source, location, files_per_batch=files_per_batch
    ).awaitTermination()
    return duplicate_groups(spark, location)


def drop_duplicates(documents: DataFrame, batches: int = 1) -> DataFrame:
    """Deduplicate `documents` using `find_duplicates`, leaving all columns unchanged."""
    spark = documents.sparkSession
    source = scratch_folder(spark, "arrivals")
    # Temporarily rename the other columns by position to avoid name collisions.
    staging_columns = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(documents.columns)
    ]
    documents.toDF(*staging_columns).write.parquet(source, compression="zstd")
    groups_df = find_duplicates(spark, source, batches)
    duplicates_df = stored(
        groups_df.filter("NOT kept").select(_LOCATOR_COLUMNS), "copies"
    )
    deduplicated_df = _with_locator(spark.read.parquet(source)).join(
        broadcast_if_small(duplicates_df), _LOCATOR_COLUMNS, "left_anti"
    )
    return deduplicated_df.select(staging_columns).toDF(*documents.columns)


def _publish_batch(
    batch: DataFrame, number: int, location: str, schema: StructType
) -> None:
    """Publish a micro-batch's occurrences together with its batch ID, so replays are idempotent."""
    store = Store(batch.sparkSession, location)
    # Even a replayed batch must be materialised, because that is what commits its state.
    with store.scratch(batch) as batch_df:
        if store.notes.get("batch", -1) >= number:
            return
        incoming_df = batch_df.filter("first IS NULL").drop("first")
        state_df = batch_df.filter("first IS NOT NULL").select("digest", "first")
        joined_df = salted_join(
            incoming_df, state_df, "digest", find_hot_keys(incoming_df, "digest")
        )
        is_hit = expr("file <> first.file OR row <> first.row")
        with (
            store.scratch(joined_df.withColumn("is_hit", is_hit)) as flagged_df,
            store.scratch(
                _get_candidate_locators(flagged_df.filter("is_hit"))
            ) as candidates_df,
            store.scratch(
                _find_hash_collisions(candidates_df, schema)
            ) as collisions_df,
        ):
            occurrences_df = flagged_df.join(
                collisions_df, _LOCATOR_COLUMNS, "left"
            ).selectExpr(
                "doc_id",
                *_LOCATOR_COLUMNS,
                "digest",
                "first.doc_id AS first_id",
                "is_hit AND variant IS NULL AS is_copy",
                "variant",
            )
            store.append(OCCURRENCES_TABLE, occurrences_df)
    store.publish(batch=number)


def _get_candidate_locators(hits_df: DataFrame) -> DataFrame:
    """Return the locators of the digest matches and of the first document with each digest."""
    first_seen_df = hits_df.selectExpr(
        "digest", "first.file", "first.row", "true AS is_first"
    ).distinct()
    return first_seen_df.union(hits_df.selectExpr("digest", *_LOCATOR_COLUMNS, "false"))


def _find_hash_collisions(candidates_df: DataFrame, schema: StructType) -> DataFrame:
    """Return (file, row, variant) for rows whose text differs from their digest's first document."""
    # Read only the files containing candidates. Spark needs the paths up front to plan the scan.
    paths = [
        _escape_glob(unquote(file))
        for (file,) in candidates_df.select("file").distinct().collect()
    ]
    empty_df = candidates_df.selectExpr(
        *_LOCATOR_COLUMNS, "string(NULL) AS variant"
    ).limit(0)
    if not paths:
        return empty_df
    documents_df = _with_locator(
        candidates_df.sparkSession.read.schema(schema).parquet(*paths)
    )
    texts_df = documents_df.join(
        broadcast_if_small(candidates_df), _LOCATOR_COLUMNS
    ).select(
        *_LOCATOR_COLUMNS,
        "digest",
        "is_first",
        normalise_whitespace(col("text")).alias("variant"),
    )
    # Grouping compares the full text, and partial aggregation collapses hot keys before the shuffle.
    variants_df = texts_df.groupBy("digest", "variant").agg(
        bool_or("is_first").alias("matches")
    )
    collisions_df = variants_df.filter("NOT matches")
    if collisions_df.isEmpty():
        return empty_df
    return texts_df.join(collisions_df, ["digest", "variant"]).select(
        *_LOCATOR_COLUMNS, "variant"
    )


def _with_locator(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS row"
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _to_glob_pattern(source: str) -> str:
    """Return a glob matching only `source`, as streaming reads accept a single file only as a glob."""
    return re.sub(r"(\w)/*$", r"[\1]", source)
