"""Reconcile the live warehouse against a full rebuild before replacing it.

In the live warehouse, existing rows always take precedence. A rebuild deduplicates across all
inputs at once and may select different rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from stallbook.functions.measures import TOTAL_TYPE
from stallbook.operators.joins import is_broadcastable
from stallbook.operators.sieve import HASH, KeyHashFilter, key_hash
from stallbook.plans.build import build_from_feeds, compute_export_id
from stallbook.plans.staging import stage_materialized
from stallbook.schema import FACT_SALES, SALE_COLUMNS, WAREHOUSE_TABLES, Table
from stallbook.sources import files
from stallbook.sources.export import read_export
from stallbook.sources.store import Store

DIFFERENCES = "differences"


def rebuild(
    spark: SparkSession, export_dir: str, deliveries: list[Store], location: str
) -> Store:
    """Build a warehouse from an export and its staged deliveries, treated as a single batch."""

    def stage_combined_feed(feed: Table) -> DataFrame:
        delivery_dfs = [delivery.read(feed.name) for delivery in deliveries]
        combined_df = reduce(
            DataFrame.union, delivery_dfs, read_export(spark, export_dir, feed)
        )
        return stage_materialized(combined_df, feed)

    source_ids = [
        compute_export_id(spark, export_dir),
        *(d.notes["source"] for d in deliveries),
    ]
    rebuilt = Store(spark, location)
    build_from_feeds(rebuilt, files.digest(str(source_ids)), stage_combined_feed)
    return rebuilt


def write_differences(live: Store, rebuilt: Store, results: Store) -> DataFrame:
    """Publish and return the diff of two warehouses, with one row per differing key in each table.

    `revenue_change` sums to the net change in revenue from switching to `rebuilt`.
    """
    diffs = [
        _diff_table(t, live.read(t.name), rebuilt.read(t.name))
        for t in WAREHOUSE_TABLES
    ]
    results.replace(DIFFERENCES, reduce(DataFrame.union, diffs))
    results.publish()
    results.expire(DIFFERENCES)
    return results.read(DIFFERENCES)


def _diff_table(table: Table, live: DataFrame, rebuilt: DataFrame) -> DataFrame:
    is_fact = table is FACT_SALES
    # Skip denormalized fact columns, as their differences are reported on the dimensions.
    columns = [name for name in table.values if not is_fact or name in SALE_COLUMNS]
    if not is_broadcastable(live):
        key_filter = _changed_keys_filter(table, columns, live, rebuilt)
        live, rebuilt = key_filter.caught(live), key_filter.caught(rebuilt)
    sides = [
        df.selectExpr(*table.key, f"struct({', '.join(columns)}) AS {side}")
        for side, df in (("live", live), ("rebuilt", rebuilt))
    ]
    changed = ", ".join(
        f"if(live.{name} <=> rebuilt.{name}, NULL, '{name}')" for name in columns
    )
    revenue_delta = "nvl(rebuilt.price, 0) - nvl(live.price, 0)" if is_fact else "NULL"
    diff_df = (
        sides[0].join(sides[1], list(table.key), "full").filter("NOT live <=> rebuilt")
    )
    return diff_df.selectExpr(
        f"'{table.name}' AS table_name",
        f"string({table.key[0]}) AS id",
        f"int({'order_item_id' if is_fact else 'NULL'}) AS order_item_id",
        """CASE WHEN rebuilt IS NULL THEN 'only_live'
                WHEN live IS NULL THEN 'only_rebuilt'
                ELSE 'changed' END AS difference""",
        f"if(live IS NULL OR rebuilt IS NULL, NULL, concat_ws(',', {changed})) AS changed_columns",
        f"CAST({revenue_delta} AS {TOTAL_TYPE}) AS revenue_change",
    )


def _changed_keys_filter(
    table: Table, columns: list[str], live: DataFrame, rebuilt: DataFrame
) -> KeyHashFilter:
    """Build a key filter for rows found on only one side, comparing 128 bits of their SHA-256."""
    fields = (f"nvl(hex(string({name})), '-')" for name in (*table.key, *columns))
    digest = expr(
        f"unhex(left(sha2(concat_ws(',', {', '.join(fields)}), 256), 32)) AS digest"
    )
    old_df, new_df = (
        df.select(key_hash(table.key), digest, lit(sign).alias("sign"))
        for df, sign in ((live, -1), (rebuilt, 1))
    )
    net_counts = (
        old_df.union(new_df).groupBy(HASH, "digest").agg(F.sum("sign").alias("balance"))
    )
    return KeyHashFilter(net_counts.filter("balance <> 0"), table.key)
