"""Seller and customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from stallbook.functions.exact import percent, decimal_divide
from stallbook.functions.measures import orders, revenue
from stallbook.warehouse import Warehouse


def top_sellers(wh: Warehouse, k: int = 10) -> DataFrame:
    """Return the top `k` sellers by revenue, breaking ties by lowest ID."""
    sellers = wh.sales.groupBy("seller_id").agg(orders(), revenue())
    return sellers.orderBy(desc("revenue"), "seller_id").limit(k)


def orders_per_seller(wh: Warehouse) -> DataFrame:
    """Divide orders by sellers, including those without sales. Multi-seller orders count once."""
    seller_count = wh.dim_seller.agg(count("*")).scalar()
    counts = wh.sales.agg(orders()).withColumn("sellers", seller_count)
    ratio = decimal_divide(col("orders"), col("sellers"), 20, 4)
    return counts.select(ratio.alias("orders_per_seller"))


def loyal_customers(wh: Warehouse, above: int = 1, k: int = 10) -> DataFrame:
    """Return the top `k` customers with over `above` orders, by order count and then lowest ID."""
    customers = wh.sales.groupBy("customer_unique_id").agg(orders(), revenue())
    repeat_customers = customers.filter(col("orders") > above)
    return repeat_customers.orderBy(desc("orders"), "customer_unique_id").limit(k)


def repeat_rate(wh: Warehouse, above: int = 1) -> DataFrame:
    """Return the number of buyers, and the count and percentage with more than `above` orders."""
    customers = wh.sales.groupBy("customer_unique_id").agg(orders())
    total_count = count("*")
    repeat_count = F.sum((col("orders") > above).cast("int"))
    return customers.agg(
        total_count.alias("customers"),
        repeat_count.alias("repeat_customers"),
        percent(repeat_count, total_count).alias("repeat_pct"),
    )
