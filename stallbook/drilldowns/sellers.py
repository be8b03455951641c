"""Drill-down queries on sellers. Sales are aggregated per seller before joins to avoid skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from stallbook.functions.labels import register_weight_band
from stallbook.functions.measures import lines, revenue, sum_totals
from stallbook.plans.build import warehouse_of


def seller_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's line count and last sale time; 0 and null for sellers with no sales."""
    wh = warehouse_of(spark, data_dir)
    activity_df = wh.sales.groupBy("seller_id").agg(
        lines(), F.max("purchase_date").alias("last_sale")
    )
    return wh.dim_seller.join(activity_df, "seller_id", "left").fillna({"lines": 0})


def seller_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue by seller-reported city."""
    wh = warehouse_of(spark, data_dir)
    totals_df = wh.sales.groupBy("seller_id").agg(lines(), revenue())
    by_city = totals_df.join(wh.dim_seller, "seller_id").groupBy("seller_city")
    return by_city.agg(*sum_totals(totals_df, "lines", "revenue"))


def sellers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct sellers with sales in each category."""
    by_category = warehouse_of(spark, data_dir).sales.groupBy("category")
    return by_category.agg(count_distinct("seller_id").alias("sellers"))


def category_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue by category and seller state."""
    sales_df = warehouse_of(spark, data_dir).sales
    return sales_df.groupBy("category", "seller_state").agg(lines(), revenue())


def seller_parcel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by seller and weight band in SQL, adding the band of the seller's mean weight."""
    register_weight_band(spark)
    return spark.sql(
        """
        SELECT *
        FROM (SELECT seller_id, weight_band(product_weight_g) AS band, count(*) AS lines
              FROM {sales} GROUP BY seller_id, band)
        JOIN (SELECT seller_id, weight_band(avg(product_weight_g)) AS mean_band
              FROM {sales} GROUP BY seller_id) USING (seller_id)
        """,
        sales=warehouse_of(spark, data_dir).sales,
    )
