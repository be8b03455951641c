"""Predict the probability of a repeat purchase from a customer's first order."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lead, lit, row_number

from stallbook.models import linear
from stallbook.warehouse import Warehouse


def examples(warehouse: Warehouse, within_days: int = 90) -> DataFrame:
    """Label each customer's first dated order with whether they `returned` within `within_days`.

    The label is final only after that window has elapsed, so train on older first orders.
    """
    orders = warehouse.dated_sales.groupBy(
        "customer_unique_id", "purchase_date", "order_id"
    ).agg(
        expr("min_by(category, order_item_id) AS x_leading_category"),
        expr("log1p(min_by(price, order_item_id)) AS x_log_leading_price"),
        expr("log1p(sum(price)) AS x_log_revenue"),
        expr("ln(count(*)) AS x_log_lines"),
    )
    window = Window.partitionBy("customer_unique_id").orderBy(
        "purchase_date", "order_id"
    )
    # Spark applies this window limit before the shuffle, so a customer's later orders add no cost.
    first_two = orders.withColumn("order_no", row_number().over(window)).filter(
        "order_no <= 2"
    )
    cutoff_date = expr(f"purchase_date + INTERVAL {within_days} DAYS")
    returned = coalesce(lead("purchase_date").over(window) <= cutoff_date, lit(False))
    return (
        first_two.withColumn("returned", returned)
        .filter("order_no = 1")
        .drop("order_no")
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression, regularised to suppress rare categories as positives are few."""
    return linear.fit_logistic_regression(train_df, "returned", penalty=0.03)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `score`, the predicted probability of a repeat purchase."""
    return model.transform(df).select(
        *df.columns, linear.positive_probability().alias("score")
    )
