"""Buyer history, retention and RFM analytics to support a loyalty programme."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date, unix_date

from stallbook.functions.clock import calendar_days_between, month_start
from stallbook.functions.exact import percent
from stallbook.functions.measures import TOTAL_TYPE, lines, orders, revenue, sum_totals
from stallbook.operators.running import with_preceding_aggregates
from stallbook.session import checkpoint
from stallbook.warehouse import Warehouse


def buyer_order_history(wh: Warehouse) -> DataFrame:
    """Return each order's totals, per-buyer sequence number and days since the previous order.

    Orders without a purchase date cannot be sequenced, so `order_no` and `gap_days` are null.
    """
    order_totals = wh.sales.groupBy(
        "order_id", "customer_unique_id", "purchase_date"
    ).agg(
        lines(),
        revenue(),
        expr(
            f"CAST(sum(price) + coalesce(sum(freight_value), 0) AS {TOTAL_TYPE}) AS total"
        ),
    )
    sequenced = with_preceding_aggregates(
        order_totals.selectExpr("*", "nvl2(purchase_date, 1, NULL) AS dated"),
        group=["customer_unique_id"],
        order=["purchase_date", "order_id"],
        sums={"earlier_orders": "dated"},
        maxima={"previous_purchase": "purchase_date"},
    )
    return sequenced.select(
        *order_totals.columns,
        expr("CAST(earlier_orders + dated AS int) AS order_no"),
        calendar_days_between("previous_purchase", "purchase_date").alias("gap_days"),
    )


def buyer_address_history(wh: Warehouse) -> DataFrame:
    """Build SCD Type 2 buyer addresses, with one version per run of dated orders to the same zip.

    A version is valid from its first order until the next version starts; the latest is open-ended.
    """
    key = "customer_unique_id"
    order_zips = wh.dated_sales.select(
        key, "purchase_date", "order_id", "customer_zip"
    ).distinct()
    sequenced = with_preceding_aggregates(
        order_zips.selectExpr(
            key, "struct(purchase_date, order_id, customer_zip) AS stop", "1 one"
        ),
        group=[key],
        order=["stop"],
        sums={"position": "one"},
        maxima={"last_stop": "stop"},
    )
    changes = sequenced.filter("NOT stop.customer_zip <=> last_stop.customer_zip")
    # Each zip change closes the previous version; a sentinel after the final order closes the last.
    sentinels = sequenced.groupBy(key).agg(count("*").alias("position"))
    bounds = changes.select(key, "position", "stop").unionByName(
        sentinels, allowMissingColumns=True
    )
    intervals = with_preceding_aggregates(
        bounds.selectExpr("*", "struct(position, stop) AS mark", "1 AS one"),
        group=[key],
        order=["position"],
        sums={"version": "one"},
        maxima={"opening": "mark"},
    )
    versions = intervals.filter("version > 0").selectExpr(
        key,
        "int(version) AS version",
        "opening.stop.customer_zip AS zip_code_prefix",
        "opening.stop.purchase_date AS valid_from",
        "stop.purchase_date AS valid_to",
        "position - opening.position AS orders",
    )
    return wh.with_state(versions, "zip_code_prefix").select(
        key, "version", "zip_code_prefix", "state", "valid_from", "valid_to", "orders"
    )


def retention_cohorts(wh: Warehouse) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by month of first purchase."""
    monthly_activity = wh.dated_sales.groupBy(
        "customer_unique_id", month_start("purchase_date").alias("month")
    ).agg(revenue())
    # Window partitions stay small: each buyer has at most one row per month.
    first_month = F.min("month").over(Window.partitionBy("customer_unique_id"))
    cohorts = (
        monthly_activity.withColumn("cohort", first_month)
        .groupBy(
            "cohort", expr("CAST(months_between(month, cohort) AS int) AS months_since")
        )
        .agg(count("*").alias("people"), *sum_totals(monthly_activity, "revenue"))
        .withColumn("cohort_people", F.max("people").over(Window.partitionBy("cohort")))
    )
    retention = percent(col("people"), col("cohort_people")).alias("retained_pct")
    return cohorts.select(
        "cohort", "months_since", "people", "cohort_people", retention, "revenue"
    )


def buyer_rfm(wh: Warehouse, num_bins: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and spend (RFM) from 1 to `num_bins`.

    A score is 1 + floor(`num_bins` * fraction of buyers with a strictly worse value), so ties get
    the same score. To avoid sorting all buyers, the threshold for each score is derived from a
    histogram of the values, and each buyer is compared against those few thresholds.
    """
    buyers = checkpoint(
        wh.dated_sales.groupBy("customer_unique_id").agg(
            unix_date(to_date(F.max("purchase_date"))).alias("last_day"),
            orders(),
            revenue(),
        )
    )
    measures = {"recency": "last_day", "frequency": "orders", "spend": "revenue"}
    histogram = (
        buyers.unpivot([], list(measures.values()), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = with_preceding_aggregates(
        histogram, ["measure"], ["value"], sums={"worse": "count"}
    )
    score = expr(f"1 + {num_bins} * worse div {buyers.count()} AS score")
    bins = (
        ranked.groupBy("measure", score).agg(F.min("value"), F.max("value")).collect()
    )

    max_day = max(
        (int(high) for measure, _, _, high in bins if measure == "last_day"), default=0
    )
    scores = []
    for name, column in measures.items():
        cases = [
            f"if({column} >= {low}, {n}, 1)"
            for measure, n, low, _ in bins
            if measure == column
        ]
        scores.append(f"array_max(array({', '.join(['1', *cases])})) AS {name}_score")
    return buyers.selectExpr(
        "customer_unique_id",
        f"{max_day} - last_day AS recency_days",
        "orders",
        "revenue",
        *scores,
    )
