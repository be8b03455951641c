"""Sales trends by time period and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping, hour, lag

from stallbook.functions.clock import month_start
from stallbook.functions.exact import percent
from stallbook.functions.measures import (
    TOTAL_TYPE,
    freight,
    lines,
    orders,
    revenue,
    sum_totals,
)
from stallbook.session import checkpoint
from stallbook.warehouse import Warehouse


def state_monthly_growth(wh: Warehouse) -> DataFrame:
    """Compute revenue and growth by state for every month from the first sale to the last.

    Months without sales are zero-filled, so growth always compares against the calendar month one
    or twelve months earlier. Growth is null if that month had no revenue.
    """
    month = month_start("purchase_date").alias("month")
    totals = checkpoint(wh.dated_sales.groupBy("state", month).agg(lines(), revenue()))
    date_spine = (
        totals.selectExpr(
            "collect_set(state) AS states", "min(month) AS first", "max(month) AS last"
        )
        .selectExpr(
            "*", "explode(sequence(0, CAST(months_between(last, first) AS int))) AS n"
        )
        .selectExpr("explode(states) AS state", "add_months(first, n) AS month")
    )
    filled = date_spine.join(totals, ["state", "month"], "left").fillna(
        {"lines": 0, "revenue": 0}
    )
    window = Window.partitionBy("state").orderBy("month")

    def compute_growth_pct(lag_months: int) -> Column:
        prior_revenue = lag("revenue", lag_months).over(window)
        return percent(col("revenue") - prior_revenue, prior_revenue, precision=24)

    return filled.select(
        "*",
        F.sum("revenue").over(window).cast(TOTAL_TYPE).alias("running_revenue"),
        compute_growth_pct(1).alias("month_growth_pct"),
        compute_growth_pct(12).alias("year_growth_pct"),
    )


def peak_hours_by_state(wh: Warehouse) -> DataFrame:
    """Return the peak sales hour by state and weekday (1 is Monday), using the earliest on ties."""
    hourly_counts = wh.dated_sales.groupBy(
        "state",
        expr("weekday(purchase_date) + 1 AS weekday"),
        hour("purchase_date").alias("hour"),
    ).count()
    return hourly_counts.groupBy("state", "weekday").agg(
        F.sum("count").alias("lines"),
        expr("max_by(hour, struct(count, -hour)) AS peak_hour"),
        F.max("count").alias("peak_lines"),
        percent(F.max("count"), F.sum("count")).alias("peak_pct"),
    )


def sales_cube(wh: Warehouse) -> DataFrame:
    """Aggregate sales over all eight grouping sets of month, state and category.

    `level` is a bitmask of rolled-up dimensions: month (4), state (2) and category (1). Each order
    has one month and state, so order counts are additive across both. Sales therefore need only two
    grouping sets, with and without category; the other subtotals roll up from that small result.
    """
    sales = wh.sales.withColumn("month", month_start("purchase_date"))
    base_totals = sales.groupingSets(
        [["month", "state", "category"], ["month", "state"]],
        "month",
        "state",
        "category",
    ).agg(
        grouping("category").alias("any_category"),
        lines(),
        orders(),
        revenue(),
        freight(),
    )
    category_keys = ["category", "any_category"]
    subtotals = base_totals.groupingSets(
        [
            [*dims, *category_keys]
            for dims in (["month", "state"], ["month"], ["state"], [])
        ],
        *["month", "state", *category_keys],
    ).agg(
        expr("4 * grouping(month) + 2 * grouping(state) + max(any_category) AS level"),
        *sum_totals(base_totals, "lines", "orders", "revenue", "freight"),
    )
    return subtotals.select(
        "level", "month", "state", "category", "lines", "orders", "revenue", "freight"
    )
