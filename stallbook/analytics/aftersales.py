"""Post-purchase analytics: payment reconciliation and review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, count, desc_nulls_last, expr

from stallbook.functions.exact import mean
from stallbook.functions.measures import TOTAL_TYPE
from stallbook.operators.keys import first_per_key
from stallbook.warehouse import Warehouse

VALID_SCORE = "review_score BETWEEN 1 AND 5"
IS_LOW_SCORE = "review_score <= 2"


def payment_reconciliation(order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile billed and paid amounts for every order in either staged feed.

    Exact duplicate payments count once. An amount is null only if its feed has no matching row.
    """
    billed = order_items.groupBy("order_id").agg(
        expr(
            f"CAST(nvl(sum(price), 0) + nvl(sum(freight_value), 0) AS {TOTAL_TYPE}) AS billed"
        )
    )
    paid = (
        payments.filter("order_id IS NOT NULL")
        .distinct()
        .groupBy("order_id")
        .agg(expr("nvl(sum(payment_value), 0) AS paid"), count("*").alias("payments"))
    )
    status_expr = """CASE WHEN billed IS NULL THEN 'no_lines'
                     WHEN paid IS NULL THEN 'no_payment'
                     WHEN paid > billed THEN 'overpaid'
                     WHEN paid < billed THEN 'underpaid'
                     ELSE 'settled' END AS status"""
    return (
        billed.join(paid, "order_id", "full")
        .fillna({"payments": 0})
        .selectExpr("*", status_expr)
    )


def category_review_scores(wh: Warehouse, reviews: DataFrame) -> DataFrame:
    """Aggregate order review scores by product category.

    Each order uses its most recently answered valid review, with ties broken by lowest score.
    """
    valid_reviews = reviews.filter(f"{VALID_SCORE} AND order_id IS NOT NULL")
    ordering = [desc_nulls_last("review_answer_timestamp"), asc("review_score")]
    scores = first_per_key(valid_reviews, ["order_id"], ordering).select(
        "order_id", "review_score"
    )
    return (
        wh.sales.select("order_id", "category")
        .distinct()
        .join(scores, "order_id", "left")
        .groupBy("category")
        .agg(
            count("*").alias("orders"),
            count("review_score").alias("reviewed_orders"),
            expr(f"count_if({IS_LOW_SCORE}) AS low_orders"),
            mean("review_score", precision=3).alias("avg_score"),
        )
    )
