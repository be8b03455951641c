"""Drill-down queries on order lines, orders and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, desc, expr

from stallbook.functions.exact import freight_share, mean
from stallbook.functions.measures import freight, lines, revenue
from stallbook.plans.build import warehouse_of
from stallbook.plans.fact import star_join
from stallbook.plans.staging import staged_export
from stallbook.schema import ORDERS, PAYMENTS
from stallbook.sources.catalog import register_view


def all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table as stored."""
    return warehouse_of(spark, data_dir).fact_sales


def described_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its customer, product, seller, and customer and seller locations."""
    wh = warehouse_of(spark, data_dir)
    return star_join(wh.sales, wh)


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales as invoice lines for accounting. Null freight is billed as zero."""
    return warehouse_of(spark, data_dir).sales.selectExpr(
        "order_id AS invoice",
        "order_item_id AS line_no",
        "to_date(purchase_date) AS invoice_date",
        "price AS goods",
        "price + nvl(freight_value, 0.00) AS billed",
    )


def line_freight_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's total cost and freight as a percentage of that total."""
    price = col("price")
    freight_value = col("freight_value")
    return warehouse_of(spark, data_dir).sales.select(
        "order_id",
        "order_item_id",
        (price + freight_value).alias("paid"),
        freight_share(freight_value, price).alias("freight_pct"),
    )


def freight_heavy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose freight exceeds their price."""
    return warehouse_of(spark, data_dir).fact_sales.filter("freight_value > price")


def price_histogram(spark: SparkSession, data_dir: str, step: int = 50) -> DataFrame:
    """Return line count and revenue per price bin of width `step`."""
    price_bin = expr(f"price div {step} * {step} AS price_from")
    return (
        warehouse_of(spark, data_dir).sales.groupBy(price_bin).agg(lines(), revenue())
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register per-order totals as the SQL view `order_totals` and return it."""
    return register_view("order_totals", _aggregate_by_order(spark, data_dir))


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their number of lines."""
    return (
        _aggregate_by_order(spark, data_dir)
        .groupBy("lines")
        .agg(count("*").alias("orders"))
    )


def largest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` orders by revenue, breaking ties by ascending order ID."""
    return (
        _aggregate_by_order(spark, data_dir)
        .orderBy(desc("revenue"), "order_id")
        .limit(k)
    )


def above_average_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with revenue above their state's mean order value, rounded to the cent."""
    orders_df = _aggregate_by_order(spark, data_dir).select(
        "state", "order_id", "revenue"
    )
    means_df = orders_df.groupBy("state").agg(
        mean("revenue", precision=20).alias("state_mean")
    )
    # Safe to broadcast: the number of states is bounded by the 100,000 possible zip prefixes.
    return orders_df.join(broadcast(means_df), "state").filter("revenue > state_mean")


def split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders fulfilled by more than one seller, which ship in separate parcels."""
    by_order = warehouse_of(spark, data_dir).sales.groupBy("order_id")
    return by_order.agg(count_distinct("seller_id").alias("sellers")).filter(
        "sellers > 1"
    )


def spend_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of unique customers and their mean and maximum lifetime spend."""
    spend_df = (
        warehouse_of(spark, data_dir).sales.groupBy("customer_unique_id").agg(revenue())
    )
    return spend_df.agg(
        count("*").alias("people"),
        mean("revenue", precision=20).alias("avg_spend"),
        F.max("revenue").alias("max_spend"),
    )


def order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged orders per status, and those with a timestamp for each fulfillment step."""
    return (
        staged_export(spark, data_dir, ORDERS)
        .groupBy("order_status")
        .agg(
            count("*").alias("orders"),
            count("order_approved_at").alias("approved"),
            count("order_delivered_carrier_date").alias("shipped"),
            count("order_delivered_customer_date").alias("delivered"),
        )
    )


def takings_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum staged payments by type after dropping exact duplicates."""
    by_type = (
        staged_export(spark, data_dir, PAYMENTS).distinct().groupBy("payment_type")
    )
    return by_type.agg(F.sum("payment_value").alias("paid"))


def typical_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean value and installment count by payment type after dropping exact duplicates."""
    by_type = (
        staged_export(spark, data_dir, PAYMENTS).distinct().groupBy("payment_type")
    )
    return by_type.agg(
        mean("payment_value").alias("avg_value"),
        mean("payment_installments", precision=12).alias("avg_installments"),
    )


def _aggregate_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    sales_df = warehouse_of(spark, data_dir).sales
    return sales_df.groupBy("order_id", "state").agg(lines(), revenue(), freight())
