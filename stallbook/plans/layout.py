"""Optimize table layout for reads with monthly partitioning and small-file compaction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stallbook.functions.clock import timestamp_ntz_literal
from stallbook.plans import database
from stallbook.schema import FACT_SALES, SALE_COLUMNS
from stallbook.session import run_concurrently
from stallbook.sources.store import SMALL_FILE_BYTES, Store

SALES_BY_MONTH = replace(FACT_SALES, name="sales_by_month")


def read_sales_between(
    warehouse: Store, start: datetime, end: datetime, since: Store | None = None
) -> DataFrame:
    """Read sales from `start` to `end` inclusive, pruning months outside the range.

    With `since`, return only sales added after that version.
    """
    months = range(start.year * 100 + start.month, end.year * 100 + end.month + 1)
    sales = warehouse.read(FACT_SALES.name, since, months).select(*SALE_COLUMNS)
    return sales.filter(
        col("purchase_date").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )


def write_by_month(store: Store, sales: DataFrame) -> None:
    """Publish a copy of the sales partitioned by `ym`, and expire the previous copy.

    Range partitioning spreads a skewed month, or even a single second, across tasks, and each file
    covers a short span sorted by purchase time. Sales without a purchase date have a null `ym`.
    """
    store.create(SALES_BY_MONTH)
    repartitioned = sales.repartitionByRange("purchase_date", *FACT_SALES.key)
    store.replace(SALES_BY_MONTH.name, repartitioned, arranged=True)
    store.publish()
    store.expire(SALES_BY_MONTH.name)


def compact_tables(
    store: Store,
    table_names: Sequence[str] = (),
    small_bytes: int = SMALL_FILE_BYTES,
    keep_versions: int = 2,
    commit: bool = True,
) -> None:
    """Compact files smaller than `small_bytes` in the given tables (default: all) in one commit.

    Files not referenced by the last `keep_versions` versions are then deleted; keeping two lets
    running queries finish. `commit=False` stops before publishing, leaving that to a later call.
    """
    table_names = list(table_names or store)
    run_concurrently(
        store.spark, [partial(store.compact, name, small_bytes) for name in table_names]
    )
    snapshot = store.at()
    if commit:
        if any(store.paths(name) != snapshot.paths(name) for name in table_names):
            store.publish()
            database.sync_database(store)
        store.expire(*table_names, versions=keep_versions)
