"""Seller performance metrics and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from stallbook.functions.exact import percent
from stallbook.functions.labels import weight_band
from stallbook.functions.measures import lines, orders, revenue
from stallbook.operators.joins import find_hot_keys, salted_join
from stallbook.operators.running import with_preceding_aggregates
from stallbook.session import checkpoint
from stallbook.warehouse import Warehouse


def seller_scorecard(wh: Warehouse) -> DataFrame:
    """Return the medium-weight parcel share and revenue rank of all sellers, even without sales.

    `cumulative_pct` is the share of total revenue from sellers with equal or higher revenue.
    Sellers tied on revenue get the same `cumulative_pct` and `revenue_rank`.
    """
    medium_count = count_if(weight_band(col("product_weight_g")) == "medium").alias(
        "medium"
    )
    totals = wh.sales.groupBy("seller_id").agg(
        orders(), lines(), revenue(), medium_count
    )
    locations = wh.with_state(wh.dim_seller, "seller_zip_code_prefix").select(
        "seller_id", "state"
    )
    sellers = checkpoint(
        locations.join(totals, "seller_id", "left").fillna(
            {"orders": 0, "lines": 0, "revenue": 0}
        )
    )
    revenue_groups = sellers.groupBy("revenue").agg(
        count("*").alias("tied"), F.sum("revenue").alias("tied_revenue")
    )
    rankings = with_preceding_aggregates(
        revenue_groups.selectExpr("*", "-revenue AS descending"),
        group=[],
        order=["descending"],
        sums={"ahead": "tied", "revenue_ahead": "tied_revenue"},
    ).withColumn("total", sellers.agg(F.sum("revenue")).scalar())
    return salted_join(
        sellers, rankings, "revenue", find_hot_keys(sellers, "revenue")
    ).select(
        "seller_id",
        "state",
        "orders",
        "lines",
        "revenue",
        percent(col("medium"), col("lines")).alias("medium_pct"),
        expr("ahead + 1 AS revenue_rank"),
        percent(expr("revenue_ahead + tied_revenue"), col("total")).alias(
            "cumulative_pct"
        ),
    )
