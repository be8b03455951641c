"""Drill-down queries by time period. Rows with a null timestamp form their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, rank, to_date

from stallbook.functions.clock import month_start
from stallbook.functions.measures import lines, revenue
from stallbook.plans.build import warehouse_of
from stallbook.plans.staging import staged_export
from stallbook.schema import REVIEWS


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per calendar year."""
    year = F.year("purchase_date").alias("year")
    return warehouse_of(spark, data_dir).sales.groupBy(year).agg(lines(), revenue())


def seasonal_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per month of the year, across all years."""
    month = F.month("purchase_date").alias("month")
    return warehouse_of(spark, data_dir).sales.groupBy(month).agg(lines(), revenue())


def daily_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue, grouped and sorted by day and state."""
    sales_df = warehouse_of(spark, data_dir).sales
    day = to_date("purchase_date").alias("day")
    return (
        sales_df.groupBy(day, "state").agg(lines(), revenue()).orderBy("day", "state")
    )


def state_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by descending line count within each month. Ties share a rank and leave a gap."""
    month = month_start("purchase_date").alias("month")
    counts_df = warehouse_of(spark, data_dir).sales.groupBy(month, "state").agg(lines())
    rank_window = Window.partitionBy("month").orderBy(desc("lines"))
    return counts_df.withColumn("rank", rank().over(rank_window))


def review_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by the hour of day they were submitted."""
    hour = F.hour("review_answer_timestamp").alias("hour")
    return (
        staged_export(spark, data_dir, REVIEWS)
        .groupBy(hour)
        .agg(count("*").alias("reviews"))
    )
