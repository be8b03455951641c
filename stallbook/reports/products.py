"""Product sales and freight cost reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from stallbook.functions.exact import freight_share, decimal_divide
from stallbook.functions.labels import weight_band
from stallbook.functions.measures import FREIGHT_TOTALS, freight_means
from stallbook.warehouse import Warehouse


def weight_range(wh: Warehouse) -> DataFrame:
    """Return the maximum and minimum product weights, including unsold products."""
    return weight_extremes(wh.dim_product)


def weight_extremes(products: DataFrame) -> DataFrame:
    return products.agg(
        F.max("product_weight_g").alias("max_weight_g"),
        F.min("product_weight_g").alias("min_weight_g"),
    )


def category_volume(wh: Warehouse, low: int = 1000, high: int = 5000) -> DataFrame:
    """Classify categories by line count: 'low' below `low`, 'high' above `high`, else 'normal'."""
    line_count = col("lines")
    volume = (
        when(line_count < low, "low")
        .when(line_count > high, "high")
        .otherwise("normal")
    )
    return wh.totals("lines", by=["category"]).withColumn("volume", volume)


def weight_band_economics(wh: Warehouse) -> DataFrame:
    """Return revenue and freight per weight band, sorted by descending line count."""
    return (
        wh.totals(*FREIGHT_TOTALS, by=["band"])
        .select("band", "revenue", "lines", *freight_means())
        .orderBy(desc("lines"), "band")
    )


def category_scorecard(wh: Warehouse, above: int = 10) -> DataFrame:
    """Return metrics for categories with more than `above` lines, sorted by descending revenue.

    `band` is based on the mean weight sold, and `freight_pct` is a ratio of category totals.
    """
    return (
        wh.totals(
            "lines", "revenue", "freight", "grams", "weighed_lines", by=["category"]
        )
        .select(
            "category",
            "lines",
            "revenue",
            weight_band(
                decimal_divide(col("grams"), col("weighed_lines"), 10, 0)
            ).alias("band"),
            freight_share(col("freight"), col("revenue")).alias("freight_pct"),
            decimal_divide(col("revenue"), col("lines"), 10, 2).alias("avg_price"),
        )
        .filter(col("lines") > above)
        .orderBy(desc("revenue"), "category")
    )
