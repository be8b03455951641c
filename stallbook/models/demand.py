"""Forecast the daily number of order lines sold in each state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    lit,
    to_date,
    try_divide,
)

from stallbook.session import checkpoint
from stallbook.warehouse import Warehouse

# A day with sales above this multiple of its weekday's median is excluded as a promotion.
# The rolling median covers this many weeks on either side.
_PROMOTION_FACTOR, _NEARBY_WEEKS = 2, 6

# With fewer days of history than this, the forecast has a level but no trend.
_MIN_TREND_DAYS = 56


def demand_forecast(
    wh: Warehouse, start: date, days: int = 28, half_life_weeks: float = 10
) -> DataFrame:
    """Return forecast and actual lines for `days` days from `start`, per state with prior sales.

    Each state gets a linear trend fitted to its full history, excluding promotion days. Weights
    decay exponentially with a half-life of `half_life_weeks`. Weekly seasonality is shared by all
    states. Sales on or after `start` do not affect the forecast.
    """
    # `t` is the day offset from `start`. This aggregation yields one row per state and day.
    t = datediff(to_date("purchase_date"), lit(start)).alias("t")
    daily_counts = checkpoint(
        wh.dated_sales.groupBy("state", t).count().filter(f"t < {days}")
    )
    daily_series = (
        daily_counts.filter("t < 0")
        .selectExpr("collect_set(state) AS states", "min(t) AS first")
        .selectExpr("states", f"explode(sequence(first, {days - 1})) AS t")
        .selectExpr("explode(states) AS state", "t", "pmod(t, 7) AS weekday")
        .join(daily_counts, ["state", "t"], "left")
        .fillna({"count": 0})
    )
    day_window, weekday_window, state_window = (
        Window.partitionBy(name) for name in ("t", "weekday", "state")
    )
    rolling_window = weekday_window.orderBy("t").rowsBetween(
        -_NEARBY_WEEKS, _NEARBY_WEEKS
    )
    rolling_median = expr(
        "percentile(if(t < 0, nullifzero(day_total), NULL), 0.5)"
    ).over(rolling_window)
    is_training_day = f"t < 0 AND day_total <= {_PROMOTION_FACTOR} * nvl(usual, 0)"
    recency_weight = f"pow(2, floor(t / 7) / {half_life_weeks})"

    def weighted_mean(value: str, window: Window, weight: str = "weight") -> Column:
        sums = (
            expr(f"sum({term})").over(window)
            for term in (f"{weight} * {value}", weight)
        )
        return try_divide(*sums)

    deseasonalised = (
        daily_series.withColumn("day_total", F.sum("count").over(day_window))
        .withColumn("usual", rolling_median)
        .withColumn("recency", expr(f"if({is_training_day}, {recency_weight}, NULL)"))
        .withColumn("rhythm", weighted_mean("day_total", weekday_window, "recency"))
        .withColumn("share", expr("try_divide(count, rhythm)"))
        .withColumn("weight", expr("nvl2(share, recency, NULL)"))
    )
    regression_stats = deseasonalised.withColumns(
        {
            "seen": count("weight").over(state_window),
            "mean_t": weighted_mean("t", state_window),
            "mean_share": weighted_mean("share", state_window),
            "mean_tt": weighted_mean("t * t", state_window),
            "mean_ts": weighted_mean("t * share", state_window),
        }
    )
    slope = (
        "nvl(try_divide(mean_ts - mean_t * mean_share, mean_tt - mean_t * mean_t), 0)"
    )
    trend = f"mean_share + if(seen < {_MIN_TREND_DAYS}, 0, {slope} * (t - mean_t))"
    return regression_stats.filter("t >= 0").select(
        "state",
        date_add(lit(start), "t").alias("day"),
        col("count").alias("actual_lines"),
        expr(f"greatest(0D, rhythm * ({trend})) AS forecast_lines"),
    )
