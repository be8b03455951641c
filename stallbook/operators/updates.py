"""SQL-style column updates as DataFrame transformations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, isnotnull, when

IGNORE_CASE_AND_ACCENTS = "UNICODE_CI_AI"


def _collated_column(name: str, collation: str | None) -> Column:
    return collate(name, collation) if collation else col(name)


def update_where(
    df: DataFrame, column: str, condition: Column, value: Column
) -> DataFrame:
    """Set `column` to `value` where `condition` is true; a null condition leaves it unchanged."""
    return df.withColumn(column, when(condition, value).otherwise(col(column)))


def update_from_lookup(
    df: DataFrame, column: str, lookup: DataFrame, collation: str | None = None
) -> DataFrame:
    """Replace values in `column` using a two-column (old, new) lookup table.

    Duplicate lookup keys resolve to their smallest non-null new value, so the join never fans out.
    Unmatched values are left unchanged.
    """
    old, new = lookup.columns
    mapping = lookup.groupBy(_collated_column(old, collation).alias("_old")).agg(
        F.min(new).alias("_new")
    )
    joined = df.join(
        mapping, _collated_column(column, collation) == col("_old"), "left"
    )
    return update_where(joined, column, isnotnull("_old"), col("_new")).drop(
        "_old", "_new"
    )


def flag_unlisted(
    df: DataFrame, column: str, lookup: DataFrame, collation: str | None = None
) -> DataFrame:
    """Add `is_unlisted`: whether `column` is NOT IN the one-column `lookup`, with SQL semantics.

    If the lookup contains a null, no rows are flagged; if it is empty, all are, including nulls.
    Uses an outer join because Spark would broadcast a NOT IN subquery regardless of its size.
    """
    values = lookup.select(
        _collated_column(lookup.columns[0], collation).alias("_listed")
    ).distinct()
    has_null = values.selectExpr("bool_or(_listed IS NULL)").scalar()
    joined = df.join(
        values, _collated_column(column, collation) == col("_listed"), "left"
    )
    not_in_lookup = f"NOT _lists_null AND {column} IS NOT NULL AND _listed IS NULL"
    return joined.withColumn("_lists_null", has_null).selectExpr(
        *df.columns, f"_lists_null IS NULL OR ({not_in_lookup}) AS is_unlisted"
    )
