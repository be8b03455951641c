"""Predict, at purchase time, the probability that an order misses its estimated delivery date."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stallbook.analytics.logistics import is_late_delivery
from stallbook.functions.clock import calendar_days_between
from stallbook.models import linear
from stallbook.warehouse import Warehouse


def examples(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Build features for staged orders with a sale, a purchase time and an estimated delivery date.

    `late` and `delivered_at` are null until the order is delivered.
    """
    promised_days = calendar_days_between(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    )
    deliveries = orders.select(
        "order_id",
        promised_days.alias("promised_days"),
        col("order_delivered_customer_date").alias("delivered_at"),
        is_late_delivery().alias("late"),
    ).filter("promised_days IS NOT NULL")
    order_features = wh.routed_sales.groupBy("order_id", "purchase_date", "state").agg(
        expr("nvl(max(km), 0) AS x_longest_km"),
        expr("sqrt(nvl(max(km), 0)) AS x_root_longest_km"),
        expr("nvl(avg(km), 0) AS x_mean_km"),
        expr("double(max(km) IS NULL) AS x_no_distance"),
        expr("double(min(seller_zip) <> max(seller_zip)) AS x_several_origins"),
        expr("log1p(nvl(max(product_weight_g), 0)) AS x_log_weight"),
    )
    return order_features.join(deliveries, "order_id").selectExpr(
        "*",
        "state AS x_state",
        "sign(promised_days) * log1p(abs(promised_days)) AS x_log_promised_days",
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression on delivered orders."""
    return linear.fit_logistic_regression(
        training.filter("late IS NOT NULL"), "late", penalty=1e-3
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `risk`, the predicted probability of late delivery."""
    return model.transform(df).select(
        *df.columns, linear.positive_probability().alias("risk")
    )
