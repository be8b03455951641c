"""Full warehouse builds that resume from completed stages after a restart.

A build is identified by its input files and the declared rules. Completed stages are stored under
`<warehouse>/_builds/<id>`, hidden from readers, and their tables are promoted to the warehouse on
commit. Rebuilding the same input is a no-op; different input replaces all five tables atomically.
A warehouse modified by later loads or corrections is overwritten only if `replace` is set.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from stallbook.plans import database
from stallbook.plans.audit import Audit, write_and_audit_sales
from stallbook.plans.dimensions import load_dimensions
from stallbook.plans.fact import find_hot_join_keys
from stallbook.plans.staging import (
    StagedFeedReader,
    compute_delivery_id,
    drop_staging,
    feeds_without_files,
    stage_delivery,
    staged_export,
    staged_feed_reader,
)
from stallbook.schema import (
    DECLARATIONS,
    DIMENSIONS,
    FACT_SALES,
    ORDER_ITEMS,
    ORDERS,
    REJECTED_DELIVERY_LINES,
    REJECTED_LINES,
    SOURCE_CATEGORIES,
    WAREHOUSE_FEEDS,
    Table,
)
from stallbook.session import application_folder, run_concurrently
from stallbook.sources import catalog, files
from stallbook.sources.csv import BlankPolicy
from stallbook.sources.export import export_path
from stallbook.sources.store import Store
from stallbook.warehouse import Dimensions, Warehouse

_DIMENSION_TABLES = [
    *(name for table in DIMENSIONS for name in (table.name, table.rejects)),
    SOURCE_CATEGORIES.name,
]


class RebuildRefused(Exception):
    """A rebuild would discard loads or corrections applied since the last build."""


def build_warehouse(
    spark: SparkSession,
    input_dir: str,
    location: str,
    max_loss: float | None = None,
    commit: bool = True,
    replace: bool = False,
) -> Store:
    """Build the warehouse at `location` from a typed export.

    Raises `LoadRefused` if more than `max_loss` of the staged lines fail to load, or if an empty
    fact table would replace a populated one. Raises `RebuildRefused` for a modified warehouse,
    unless `replace` is set. With `commit=False` the job stops after writing and auditing the fact
    table; a later run can then publish it.
    """
    warehouse = Store(spark, location)
    read_feed = partial(staged_export, spark, input_dir)
    build_from_feeds(
        warehouse,
        compute_export_id(spark, input_dir),
        read_feed,
        max_loss,
        commit,
        replace,
    )
    return warehouse


def build_database(
    spark: SparkSession, input_dir: str, name: str, location: str | None = None
) -> Store:
    """Build a warehouse from an export and register it as the SQL database `name`."""
    warehouse = build_warehouse(
        spark, input_dir, location or catalog.default_location(spark, name)
    )
    database.register_database(warehouse, name)
    return warehouse


def build_from_feeds(
    warehouse: Store,
    source: str,
    read_feed: StagedFeedReader,
    max_loss: float | None = None,
    commit: bool = True,
    replace: bool = False,
) -> None:
    """Build like `build_warehouse`, from feeds staged on read and identified by `source`."""
    if _is_current(warehouse, source, replace):
        return
    build = _Build(warehouse, source)
    staging = Store(warehouse.spark, f"{build.stages.root}/staging")
    run_concurrently(
        warehouse.spark,
        [
            partial(build.stage_orders, staging, read_feed),
            partial(build.write_dimensions, read_feed),
        ],
    )
    build.write_fact(staging)
    if commit:
        build.commit(max_loss)
        drop_staging(staging)


def build_from_csv(
    spark: SparkSession,
    input_dir: str,
    location: str,
    max_loss: float | None = None,
    blanks: BlankPolicy = "zero",
    replace: bool = False,
) -> Store:
    """Build the warehouse from a CSV delivery. Quarantined rows stay in `<location>/_staging`."""
    warehouse = Store(spark, location)
    source = compute_delivery_id(spark, input_dir, blanks)
    if not _is_current(warehouse, source, replace):
        staging = stage_delivery(
            spark, input_dir, f"{warehouse.root}/_staging/{source}", blanks
        )
        build_from_staging(staging, warehouse, max_loss, replace)
        drop_staging(staging)
    return warehouse


def build_from_staging(
    staging: Store,
    warehouse: Store,
    max_loss: float | None = None,
    replace: bool = False,
) -> None:
    """Build the warehouse from an already staged delivery, leaving the staging tables in place."""
    if missing := feeds_without_files(staging) & {
        feed.name for feed in WAREHOUSE_FEEDS
    }:
        raise FileNotFoundError(
            f"A build needs a file for {', '.join(sorted(missing))}"
        )
    if not _is_current(warehouse, staging.notes["source"], replace):
        build = _Build(warehouse, staging.notes["source"])
        build.write_dimensions(staged_feed_reader(staging))
        build.write_fact(staging)
        build.commit(max_loss)


def get_or_build_store(spark: SparkSession, data_dir: str) -> Store:
    """Return an application-scoped warehouse for an export, for jobs given no stored warehouse.

    The first call builds it in the shared scratch folder. Later calls reuse it unless the export's
    files have changed. Jobs that modify it must work on a `branch`.
    """
    with application_folder(spark, "warehouse", data_dir) as location:
        return build_warehouse(spark, data_dir, location)


def get_or_build_dimensions(spark: SparkSession, data_dir: str) -> Store:
    """Return the four dimensions of `get_or_build_store` without building the fact table."""
    with application_folder(spark, "warehouse", data_dir) as location:
        build = _Build(Store(spark, location), compute_export_id(spark, data_dir))
        build.write_dimensions(partial(staged_export, spark, data_dir))
        return build.stages


def warehouse_of(spark: SparkSession, folder: str) -> Warehouse:
    """Return the warehouse published in `folder`, or else one built from the export there."""
    published = Store(spark, folder)
    return Warehouse.of(
        published if published.version else get_or_build_store(spark, folder)
    )


def get_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    """Return the dimensions of `warehouse_of` without building the fact table."""
    published = Store(spark, folder)
    return Dimensions.of(
        published if published.version else get_or_build_dimensions(spark, folder)
    )


def compute_export_id(spark: SparkSession, input_dir: str) -> str:
    """Return a fingerprint of the export's input files and the declared rules."""
    fingerprint = files.fingerprint(
        spark, [export_path(input_dir, feed) for feed in WAREHOUSE_FEEDS]
    )
    return files.digest(f"{fingerprint} {DECLARATIONS}")


def _is_current(warehouse: Store, source: str, replace: bool) -> bool:
    """Return whether the warehouse was built from `source`; raise if a needed rebuild is unsafe."""
    if warehouse.notes.get("source") == source:
        return True
    if warehouse.notes.get("amended") and not replace:
        raise RebuildRefused(
            f"{warehouse.root} has later loads or corrections that a new build would discard;"
            " build elsewhere, or ask to replace it"
        )
    return False


class _Build:
    """A resumable build. Stages completed by an earlier run are skipped."""

    def __init__(self, warehouse: Store, source: str):
        self.warehouse = warehouse
        self.source = source
        self.stages = Store(warehouse.spark, f"{warehouse.root}/_builds/{source}")
        self.hot: list[int] | None = None

    def stage_orders(self, staging: Store, read_feed: StagedFeedReader) -> None:
        """Materialise orders and order items, which are read repeatedly, and find their hot keys.

        The other feeds are staged on read while the dimensions are loaded.
        """
        if ORDERS.name in staging or FACT_SALES.name in self.stages:
            return

        def write_feed(feed: Table) -> None:
            staging.replace(feed.name, read_feed(feed))

        run_concurrently(
            staging.spark, [partial(write_feed, feed) for feed in (ORDER_ITEMS, ORDERS)]
        )
        staging.publish()
        self.hot = find_hot_join_keys(
            staging.read(ORDER_ITEMS.name), staging.read(ORDERS.name)
        )

    def write_dimensions(self, read_feed: StagedFeedReader) -> None:
        if not self.stages.version:
            load_dimensions(self.stages, read_feed)
            self.stages.publish()
        # An initial build can publish its dimensions early, as no sales exist to conflict with them.
        if FACT_SALES.name not in self.warehouse:
            self.warehouse.create(FACT_SALES)
            self.warehouse.adopt(self.stages, _DIMENSION_TABLES)
            self.warehouse.publish()

    def write_fact(self, staging: Store) -> None:
        if FACT_SALES.name not in self.stages:
            lines = staging.read(ORDER_ITEMS.name)
            orders = staging.read(ORDERS.name)
            audit = write_and_audit_sales(
                self.stages, lines, orders, Dimensions.of(self.stages), self.hot
            )
            self.stages.publish(audit=asdict(audit))

    def commit(self, max_loss: float | None) -> None:
        audit = self.stages.notes["audit"]
        target_is_empty = not self.warehouse.paths(FACT_SALES.name)
        Audit(**audit).require_pass(max_loss, allow_empty=target_is_empty)
        self.warehouse.adopt(
            self.stages, [*_DIMENSION_TABLES, FACT_SALES.name, REJECTED_LINES.name]
        )
        self.warehouse.create(REJECTED_DELIVERY_LINES)
        self.warehouse.clear(REJECTED_DELIVERY_LINES.name)
        self.warehouse.publish(
            source=self.source, audit=audit, deliveries=[], amended=False
        )
        database.sync_database(self.warehouse)
