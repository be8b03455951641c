"""Drill-down queries on sales by geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when

from stallbook.functions.measures import freight, lines, revenue, sum_totals
from stallbook.plans.build import warehouse_of
from stallbook.reports.regions import demand_by_zip


def buyer_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue by customer-reported city and state looked up by zip code."""
    wh = warehouse_of(spark, data_dir)
    totals_df = wh.sales.groupBy("customer_id").agg(lines(), revenue())
    enriched_df = wh.with_state(
        totals_df.join(wh.dim_customer, "customer_id"), "customer_zip_code_prefix"
    )
    return enriched_df.groupBy("state", "customer_city").agg(
        *sum_totals(totals_df, "lines", "revenue")
    )


def demand_grid(spark: SparkSession, data_dir: str, places: int = 1) -> DataFrame:
    """Count order lines by customer coordinates rounded to `places` decimals, for a heat map."""
    grid_cols = [
        F.round(axis, places).cast("decimal(11,8)").alias(axis)
        for axis in ("lat", "lng")
    ]
    zip_demand_df = demand_by_zip(warehouse_of(spark, data_dir))
    return zip_demand_df.groupBy(*grid_cols).agg(*sum_totals(zip_demand_df, "lines"))


def shipment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals for local (same zip code), in-state and interstate shipments."""
    shipment_type = (
        when(col("customer_zip") == col("seller_zip"), "local")
        .when(col("state") == col("seller_state"), "in_state")
        .otherwise("interstate")
    )
    sales_df = warehouse_of(spark, data_dir).sales
    return sales_df.groupBy(shipment_type.alias("reach")).agg(
        lines(), revenue(), freight()
    )


def state_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customers, products and sellers in each state's sales."""
    by_state = warehouse_of(spark, data_dir).sales.groupBy("state")
    return by_state.agg(
        count_distinct("customer_unique_id").alias("people"),
        count_distinct("product_id").alias("products"),
        count_distinct("seller_id").alias("sellers"),
    )


def free_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, free-shipping and null-freight order lines per state."""
    by_state = warehouse_of(spark, data_dir).sales.groupBy("state")
    return by_state.agg(
        lines(),
        expr("sum(if(freight_value = 0, 1, 0)) AS free_lines"),
        expr("sum(if(freight_value IS NULL, 1, 0)) AS unknown_lines"),
    )
