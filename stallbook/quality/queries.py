"""Run data quality checks on every raw table of an export, before deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from stallbook.quality import checks
from stallbook.schema import (
    CUSTOMERS,
    FEEDS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Table,
)
from stallbook.sources.export import export_name, read_export

# Each entry is (child feed, child column, parent feed, parent column).
FOREIGN_KEYS = (
    (ORDER_ITEMS, "order_id", ORDERS, "order_id"),
    (ORDER_ITEMS, "product_id", PRODUCTS, "product_id"),
    (ORDER_ITEMS, "seller_id", SELLERS, "seller_id"),
    (ORDERS, "customer_id", CUSTOMERS, "customer_id"),
    (CUSTOMERS, "customer_zip_code_prefix", GEOLOCATION, "geolocation_zip_code_prefix"),
    (SELLERS, "seller_zip_code_prefix", GEOLOCATION, "geolocation_zip_code_prefix"),
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the five keyed feeds. `id` is the first key column."""

    def check_keys(df: DataFrame, feed: Table) -> DataFrame:
        return checks.key_problems(df, feed).withColumnRenamed(feed.key[0], "id")

    violations = _run_check_per_feed(
        spark, data_dir, [feed for feed in FEEDS if feed.key], check_keys
    )
    return violations.select(
        "table_name", "id", "order_item_id", "problem", "row_count", "versions"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to missing orders, customers, products, sellers and zip codes."""
    read = partial(read_export, spark, data_dir)
    orphan_dfs = [
        checks.missing_parents(
            read(child), column, read(parent).select(key)
        ).selectExpr(
            f"'{export_name(child)}' AS table_name",
            f"'{column}' AS column_name",
            f"CAST({column} AS string) AS missing_value",
            "row_count",
        )
        for child, column, parent, key in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, orphan_dfs)


def check_column_rules(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str] = ("not_null", "range", "length"),
) -> DataFrame:
    """Count failed rows for each declared rule of the given `kinds`, including zero counts."""
    rules = {
        feed: [rule for rule in feed.rules if rule.kind in kinds] for feed in FEEDS
    }
    return _run_check_per_feed(
        spark,
        data_dir,
        [feed for feed in FEEDS if rules[feed]],
        lambda df, feed: checks.rule_failures(df, rules[feed]),
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing states, unique customer IDs and prices."""
    return check_column_rules(spark, data_dir, ["not_null"])


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range zip codes, coordinates, amounts and weights."""
    return check_column_rules(spark, data_dir, ["range"])


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strings that exceed their declared length limit."""
    return check_column_rules(spark, data_dir, ["length"])


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, empty strings and max length for each column of each feed."""
    return _run_check_per_feed(spark, data_dir, FEEDS, lambda df, _: checks.profile(df))


def _run_check_per_feed(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Table],
    check: Callable[[DataFrame, Table], DataFrame],
) -> DataFrame:
    results = [
        check(read_export(spark, data_dir, feed), feed).selectExpr(
            f"'{export_name(feed)}' AS table_name", "*"
        )
        for feed in feeds
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), results)
