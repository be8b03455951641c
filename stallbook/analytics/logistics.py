"""Logistics analytics: shipping lanes, delivery times and freight cost drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    rank,
    when,
    zeroifnull,
)

from stallbook.functions.clock import calendar_days_between
from stallbook.functions.exact import freight_share, decimal_divide
from stallbook.functions.measures import freight, lines, revenue
from stallbook.reports.products import category_scorecard
from stallbook.reports.regions import logistics_diagnosis, state_logistics
from stallbook.session import checkpoint
from stallbook.warehouse import Warehouse


def shipping_lanes(wh: Warehouse) -> DataFrame:
    """Aggregate volume, freight and mean distance by seller state and buyer state."""
    return wh.routed_sales.groupBy(
        "seller_state", col("state").alias("buyer_state")
    ).agg(
        lines(),
        revenue(),
        freight(),
        freight_share(F.sum("freight_value"), F.sum("price")).alias("freight_pct"),
        avg("km").alias("mean_km"),
    )


def is_late_delivery() -> Column:
    """Return whether the delivery day is after the estimated day, or null if either is missing."""
    return (
        calendar_days_between(
            "order_estimated_delivery_date", "order_delivered_customer_date"
        )
        > 0
    )


def delivery_performance(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Compute delivery times, late order counts and freight share for each buyer state.

    `orders` holds the staged orders. Those delivered before their purchase day count as
    undelivered. The 90th percentile is exact, computed from a histogram of delivery days.
    """
    days = calendar_days_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    deliveries = orders.select(
        "order_id",
        when(days >= 0, days).alias("days"),
        ((days >= 0) & is_late_delivery()).alias("late"),
    )
    histogram = (
        wh.sales.select("order_id", "state")
        .distinct()
        .join(deliveries, "order_id")
        .groupBy("state", "days")
        .agg(
            count("*").alias("orders"),
            count("days").alias("delivered"),
            count_if("late").alias("late"),
        )
    )
    window = Window.partitionBy("state")
    cumulative = F.sum("delivered").over(window.orderBy("days"))
    delivered = F.sum("delivered")
    state_metrics = (
        histogram.withColumn(
            "covers_90_pct", 10 * cumulative >= 9 * delivered.over(window)
        )
        .groupBy("state")
        .agg(
            F.sum("orders").alias("orders"),
            delivered.alias("delivered_orders"),
            decimal_divide(expr("sum(days * delivered)"), delivered, 10, 2).alias(
                "avg_days"
            ),
            expr("min(days) FILTER (WHERE covers_90_pct) AS p90_days"),
            F.sum("late").alias("late_orders"),
        )
    )
    return state_metrics.join(
        state_logistics(wh).select("state", "freight_pct"), "state"
    )


def order_backlog(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Count daily placed orders and end-of-day open, unshipped and overdue orders by state.

    `orders` holds the staged orders; canceled and out-of-stock orders are excluded. Each order
    emits +1 on the day it enters a stage and -1 on the day it leaves. The backlog is the running
    sum of these deltas, so the cost per order does not depend on how long it stays open.
    """
    eligible = orders.filter(
        "nvl(order_status, '') NOT IN ('canceled', 'out_of_stock')"
    ).selectExpr(
        "order_id",
        "date(order_purchase_timestamp) AS bought",
        "date(order_delivered_carrier_date) AS shipped",
        "date(order_delivered_customer_date) AS delivered",
        "date(order_estimated_delivery_date) AS due",
    )
    stages = {
        "placed_orders": ("bought", "bought + 1"),
        "open_orders": ("bought", "delivered"),
        "unshipped_orders": ("bought", "least(shipped, delivered)"),
        "overdue_orders": ("nvl2(due, greatest(bought, due), NULL)", "delivered"),
    }
    intervals = ", ".join(
        f"'{name}', {start}, {end}" for name, (start, end) in stages.items()
    )
    daily_deltas = checkpoint(
        wh.dated_sales.select("order_id", "state")
        .distinct()
        .join(eligible, "order_id")
        .selectExpr(
            "state", f"stack({len(stages)}, {intervals}) AS (stage, enters, leaves)"
        )
        .filter("enters IS NOT NULL AND (leaves IS NULL OR enters < leaves)")
        .selectExpr("state", "stage", "stack(2, enters, 1, leaves, -1) AS (day, step)")
        .groupBy("state", "day")
        .agg(
            expr("bool_or(stage = 'placed_orders' AND step = 1) AS has_purchase"),
            *(expr(f"sum(if(stage = '{name}', step, 0)) AS {name}") for name in stages),
        )
    )
    date_spine = (
        daily_deltas.filter("has_purchase")
        .selectExpr(
            "collect_set(state) AS states", "min(day) AS first", "max(day) AS last"
        )
        .selectExpr("states", "explode(sequence(first, last)) AS day")
        .selectExpr("explode(states) AS state", "day")
    )
    window = Window.partitionBy("state").orderBy("day")
    backlog = [zeroifnull(F.sum(name).over(window)).alias(name) for name in stages]
    return date_spine.join(daily_deltas, ["state", "day"], "left").select(
        "state", "day", *backlog
    )


def zip_state_conflicts(wh: Warehouse, geolocation: DataFrame) -> DataFrame:
    """Find zips with multiple states in staged `geolocation` and count the affected sales lines."""
    zip_state_counts = (
        geolocation.selectExpr(
            "geolocation_zip_code_prefix AS zip_code_prefix",
            "geolocation_state AS state",
        )
        .dropna()
        .groupBy("zip_code_prefix", "state")
        .count()
    )
    zip_summary = zip_state_counts.groupBy("zip_code_prefix").agg(
        count("*").alias("states"),
        F.sum("count").alias("samples"),
        expr("min_by(state, struct(-count, state)) AS majority_state"),
    )
    assigned_states = wh.dim_geo.selectExpr("zip_code_prefix", "state AS chosen_state")
    sales_by_zip = wh.sales.groupBy(col("customer_zip").alias("zip_code_prefix")).agg(
        lines()
    )
    return (
        zip_summary.filter("states > 1")
        .join(assigned_states, "zip_code_prefix", "left")
        .join(sales_by_zip, "zip_code_prefix", "left")
        .fillna({"lines": 0})
    )


def volume_freight_correlation(wh: Warehouse) -> DataFrame:
    """Correlate volume with freight share (Pearson and Spearman) at category and state level."""
    measures = ("lines", "CAST(freight_pct AS double) AS share")
    points = (
        category_scorecard(wh)
        .selectExpr("'category' AS level", *measures)
        .union(logistics_diagnosis(wh).selectExpr("'state' AS level", *measures))
        .dropna()
    )
    ranked = points.withColumns(
        {f"{name}_rank": _mean_rank(name) for name in ("lines", "share")}
    )
    levels = points.sparkSession.sql(
        "SELECT explode(array('category', 'state')) AS level"
    )
    return (
        ranked.unionByName(levels, allowMissingColumns=True)
        .groupBy("level")
        .agg(
            count("lines").alias("points"),
            _safe_correlation("lines", "share").alias("pearson"),
            _safe_correlation("lines_rank", "share_rank").alias("spearman"),
        )
    )


def _mean_rank(column: str) -> Column:
    window = Window.partitionBy("level").orderBy(column)
    return (rank().over(window) + count("*").over(window)) / 2


def _safe_correlation(x: str, y: str) -> Column:
    """Return Pearson's r, or null for a constant column, where Spark's `corr` divides by zero."""
    corr_expr = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return expr(f"if({has_variance}, greatest(-1, least(1, {corr_expr})), NULL)")
