"""Deterministic deduplication by key, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, isnull, spark_partition_id

from stallbook.operators.joins import (
    find_hot_keys,
    is_hot,
    salted_join,
    prefilter_by_batch_keys,
)
from stallbook.operators.rules import refuse
from stallbook.schema import REASON


def ascending(columns: Iterable[str]) -> list[Column]:
    """Return the default sort order for rows sharing a key: ascending, nulls last."""
    return [asc_nulls_last(name) for name in columns]


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, sorted by `order`.

    Spark also applies this window limit before the shuffle, so even a key with a third of all rows
    shuffles just one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def reject_duplicate_keys(
    validated: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Accept the first valid row per key by `order` and reject the rest as 'repeated_key'.

    Rejected rows must be retained, so they cannot be dropped before the shuffle. Instead, rows of a
    `hot` key are first ranked within each input partition, and only the top row of each goes to a
    single task for the final ranking. All other rows are shuffled once.
    """

    def mark_duplicates(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*key, *partition_cols).orderBy(*order)
        )
        ranked = df.withColumn("_place", row_number)
        return refuse(ranked, {"repeated_key": "_place > 1"}).drop("_place")

    hot = find_hot_keys(validated, key) if hot is None else hot
    df = validated.withColumn("_heat", spark_partition_id())
    if hot:
        hot_rows = mark_duplicates(df.filter(is_hot(key, hot)), isnull(REASON), "_heat")
        df = df.filter(f"NOT {is_hot(key, hot)}").union(hot_rows)
    return mark_duplicates(df, expr(f"if({REASON} IS NULL, -1, _heat)")).drop("_heat")


def flag_existing_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str], hot: Sequence[int] = ()
) -> DataFrame:
    """Add `is_stored`: whether the row's key is in `existing`, whose keys must be unique.

    The existing table is scanned and prefiltered, so only keys that may be in the batch are joined.
    """
    candidates = prefilter_by_batch_keys(existing.select(*key), df, *key)
    flagged = salted_join(
        df, candidates.selectExpr("*", "true AS _present"), key, hot, "left"
    )
    return flagged.selectExpr(*df.columns, "_present IS NOT NULL AS is_stored")


def reject_existing_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str], hot: Sequence[int] = ()
) -> DataFrame:
    """Reject rows whose key is already in `existing`, with the reason 'stored_key'."""
    flagged = flag_existing_keys(df, existing, key, hot)
    return refuse(flagged, {"stored_key": "is_stored"}).drop("is_stored")
