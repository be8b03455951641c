"""Regional reports on customer demand and freight costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, desc_nulls_last, expr, rank

from stallbook.functions.exact import decimal_divide
from stallbook.functions.labels import (
    OPTIMIZABLE_FROM,
    OPTIMIZABLE_TO,
    freight_diagnosis,
)
from stallbook.functions.measures import FREIGHT_TOTALS, freight_means, orders
from stallbook.warehouse import Warehouse

# A state's order line count must exceed this for its metrics to be considered actionable.
LOW_VOLUME_THRESHOLD = 100


def customers_by_state(wh: Warehouse) -> DataFrame:
    """Count the distinct customer IDs with a sale, grouped by state."""
    return wh.sales.groupBy("state").agg(
        count_distinct("customer_id").alias("customers")
    )


def category_rank_by_state(wh: Warehouse) -> DataFrame:
    """Rank categories by order count within each state. Ties share a rank and leave a gap."""
    rank_window = Window.partitionBy("state").orderBy(desc("orders"))
    order_counts_df = wh.sales.groupBy("state", "category").agg(orders())
    return order_counts_df.withColumn("rank", rank().over(rank_window))


def demand_by_zip(wh: Warehouse) -> DataFrame:
    """Return state, coordinates and order line count per customer zip (at most 100,000 rows)."""
    return wh.with_position(
        wh.totals("lines", by=["customer_zip", "state"]), "customer_zip"
    )


def demand_centroid(wh: Warehouse, above: int = LOW_VOLUME_THRESHOLD) -> DataFrame:
    """Return the line-weighted customer centroid of each state with over `above` order lines."""
    centroid_cols = [
        decimal_divide(
            expr(f"sum({coord} * lines)"), expr(f"sum(nvl2({coord}, lines, 0))"), 7, 4
        ).alias(coord)
        for coord in ("lat", "lng")
    ]
    states_df = (
        demand_by_zip(wh)
        .groupBy("state")
        .agg(*centroid_cols, F.sum("lines").alias("lines"))
    )
    return states_df.filter(col("lines") > above).orderBy(desc("lines"), "state")


def state_logistics(wh: Warehouse) -> DataFrame:
    """Return the average price, average freight and freight share per state."""
    return wh.totals(*FREIGHT_TOTALS, by=["state"]).select(
        "state", "lines", *freight_means()
    )


def diagnose_states(
    logistics_df: DataFrame,
    above: int = LOW_VOLUME_THRESHOLD,
    low: float = OPTIMIZABLE_FROM,
    high: float = OPTIMIZABLE_TO,
) -> DataFrame:
    """Classify `state_logistics` rows with over `above` lines, highest freight share first."""
    diagnosis = freight_diagnosis(col("freight_pct"), low, high)
    return (
        logistics_df.filter(col("lines") > above)
        .select("state", "lines", "freight_pct", diagnosis.alias("diagnosis"))
        .orderBy(desc_nulls_last("freight_pct"), "state")
    )


def logistics_diagnosis(wh: Warehouse, **thresholds: float) -> DataFrame:
    """Classify states by freight share; see `diagnose_states` for the thresholds."""
    return diagnose_states(state_logistics(wh), **thresholds)
