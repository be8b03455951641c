"""Named sales aggregations, defined once to keep all reports consistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from stallbook.functions.exact import freight_share, decimal_divide

# Data type for monetary totals.
TOTAL_TYPE = "decimal(20,2)"

# All per-group sales aggregates that the reports need, except distinct counts.
TOTAL_EXPRESSIONS = {
    "lines": "count(*)",
    "revenue": "sum(price)",
    "freight": "sum(freight_value)",
    "freight_lines": "count(freight_value)",
    "grams": "sum(product_weight_g)",
    "weighed_lines": "count(product_weight_g)",
    "min_price": "min(price)",
    "max_price": "max(price)",
    "first_purchase": "min(purchase_date)",
    "last_purchase": "max(purchase_date)",
}
FREIGHT_TOTALS = ("lines", "revenue", "freight", "freight_lines")


def lines() -> Column:
    return count("*").alias("lines")


def orders() -> Column:
    return count_distinct("order_id").alias("orders")


def revenue() -> Column:
    return F.sum("price").cast(TOTAL_TYPE).alias("revenue")


def freight() -> Column:
    """Return the sum of the non-null freight charges, or null if there are none."""
    return F.sum("freight_value").alias("freight")


def sum_totals(totals_df: DataFrame, *column_names: str) -> list[Column]:
    """Return expressions that sum pre-aggregated columns, preserving their names and types."""
    dtypes = dict(totals_df.dtypes)
    return [
        expr(f"CAST(sum({name}) AS {dtypes[name]}) AS {name}") for name in column_names
    ]


def freight_totals() -> list[Column]:
    """Return the sums and counts used by `freight_means`. They are additive across batches."""
    return [expr(f"{TOTAL_EXPRESSIONS[name]} AS {name}") for name in FREIGHT_TOTALS]


def freight_means() -> list[Column]:
    """Derive `avg_price`, `avg_freight` and `freight_pct` from the `freight_totals` columns.

    `freight_pct` uses the two unrounded means, which effectively imputes null freight with the mean
    freight. A ratio of sums would treat it as zero.
    """
    line_count = col("lines")
    freight_count = col("freight_lines")
    total_revenue = col("revenue")
    total_freight = col("freight")
    return [
        decimal_divide(total_revenue, line_count, 10, 2).alias("avg_price"),
        decimal_divide(total_freight, freight_count, 10, 2).alias("avg_freight"),
        freight_share(total_freight * line_count, total_revenue * freight_count).alias(
            "freight_pct"
        ),
    ]
