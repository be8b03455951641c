"""Reports on sales volume, revenue and trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc

from stallbook.functions.exact import decimal_divide
from stallbook.functions.measures import lines, orders, revenue
from stallbook.warehouse import Warehouse, axis


def date_range(wh: Warehouse) -> DataFrame:
    """Return the latest and earliest purchase timestamps."""
    return wh.totals("last_purchase", "first_purchase")


def total_revenue(wh: Warehouse) -> DataFrame:
    """Return the sum of all order line prices, or null if there are no sales."""
    return wh.totals("revenue")


def entity_counts(wh: Warehouse) -> DataFrame:
    """Count the distinct orders, customer IDs and sellers with at least one sale."""
    return wh.sales.agg(
        orders(),
        count_distinct("customer_id").alias("customers"),
        count_distinct("seller_id").alias("sellers"),
    )


def price_range(wh: Warehouse) -> DataFrame:
    """Return the maximum and minimum order line prices."""
    return wh.totals("max_price", "min_price")


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by year and month. Undated sales have null for both keys."""
    return sales.groupBy(axis("year"), axis("month")).agg(lines(), revenue())


def monthly_sales(wh: Warehouse) -> DataFrame:
    """Return line count and revenue per month, oldest first. Months with no sales are omitted."""
    return wh.totals("lines", "revenue", by=["year", "month"]).orderBy("year", "month")


def average_order_value(wh: Warehouse) -> DataFrame:
    """Return the average revenue per order."""
    avg_order_value = decimal_divide(F.sum("price"), count_distinct("order_id"), 20, 2)
    return wh.sales.agg(avg_order_value.alias("avg_order_value"))


def hourly_demand(wh: Warehouse) -> DataFrame:
    """Count order lines by hour of day, highest count first."""
    return wh.totals("lines", by=["hour"]).orderBy(desc("lines"), "hour")
