"""Train and score each model on a time-based split of a data directory.

Results include the actual outcome alongside the prediction, so models can be evaluated on held-out
rows. Fitted models are saved to `model_location`, which defaults to the shared scratch folder.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from stallbook.analytics.hubs import get_high_freight_states, hub_site_median
from stallbook.functions.clock import timestamp_ntz_literal
from stallbook.models import (
    category,
    demand,
    freight,
    late_delivery,
    offers,
    repeat_buyer,
    review_text,
)
from stallbook.operators.rules import filter_valid_rows
from stallbook.plans.build import warehouse_of
from stallbook.plans.dimensions import validate_translated_products
from stallbook.plans.staging import staged_delivery, staged_export
from stallbook.schema import ORDERS, PRODUCTS, REVIEWS
from stallbook.session import checkpoint, scratch_folder, run_concurrently

CUTOFF = date(2023, 10, 1)


def freight_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_location: str | None = None,
) -> DataFrame:
    """Train on sales with known freight before `cutoff` and predict freight for all other sales."""
    products = staged_export(spark, data_dir, PRODUCTS)
    sales = freight.examples(warehouse_of(spark, data_dir), products)
    is_training = _is_before("purchase_date", cutoff) & isnotnull("freight_value")
    model = _persist_model(
        spark, freight.fit(sales.filter(is_training)), model_location
    )
    scored = freight.score(model, sales.filter(~is_training))
    return scored.select(
        "order_id", "order_item_id", "freight_value", "predicted_freight"
    )


def hub_savings_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the freight savings from a depot at the best site in each high-freight state."""
    wh = warehouse_of(spark, data_dir)
    sales = freight.examples(wh, staged_export(spark, data_dir, PRODUCTS))
    sites = hub_site_median(wh).join(get_high_freight_states(wh), "state", "left_semi")
    model, depots = run_concurrently(
        spark, [partial(freight.fit, sales), partial(checkpoint, sites)]
    )
    return freight.estimate_depot_savings(model, sales, depots)


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_location: str | None = None,
) -> DataFrame:
    """Train on orders delivered before `cutoff` and score lateness risk for orders from then on."""
    staged_orders = staged_export(spark, data_dir, ORDERS)
    orders = checkpoint(
        late_delivery.examples(warehouse_of(spark, data_dir), staged_orders)
    )
    before_cutoff = _is_before("purchase_date", cutoff)
    training = orders.filter(before_cutoff & _is_before("delivered_at", cutoff))
    model = _persist_model(spark, late_delivery.fit(training), model_location)
    return late_delivery.score(model, orders.filter(~before_cutoff)).select(
        "order_id", "late", "risk"
    )


def repeat_buyer_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2023, 4, 1),
    score_from: date = date(2023, 7, 1),
    score_before: date = CUTOFF,
    model_location: str | None = None,
) -> DataFrame:
    """Predict the 90-day repeat purchase probability for each new buyer in the scoring period.

    Training ends at least 90 days before that period, so all training labels are known by then.
    """
    buyers = checkpoint(repeat_buyer.examples(warehouse_of(spark, data_dir)))
    training = buyers.filter(_is_before("purchase_date", train_before))
    model = _persist_model(spark, repeat_buyer.fit(training), model_location)
    in_scoring_period = ~_is_before("purchase_date", score_from) & _is_before(
        "purchase_date", score_before
    )
    scored = repeat_buyer.score(model, buyers.filter(in_scoring_period))
    return scored.select("customer_unique_id", "returned", "score")


def review_text_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_location: str | None = None,
) -> DataFrame:
    """Use review text to predict the probability that each review from `cutoff` on is negative."""
    reviews = checkpoint(review_text.examples(staged_export(spark, data_dir, REVIEWS)))
    before_cutoff = _is_before("review_creation_date", cutoff)
    model = _persist_model(
        spark, review_text.fit(reviews.filter(before_cutoff)), model_location
    )
    scored = review_text.score(model, reviews.filter(~before_cutoff))
    return scored.select("review_id", "order_id", "unhappy", "risk")


def category_imputation(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Suggest a category for uncategorised products and for new products in the incoming batch."""
    existing, incoming = (
        category.build_examples(
            filter_valid_rows(validate_translated_products(read_staged)),
            read_staged(PRODUCTS),
        )
        for read_staged in (
            partial(reader, spark, data_dir)
            for reader in (staged_export, staged_delivery)
        )
    )
    existing = checkpoint(existing)
    model = _persist_model(spark, category.fit(existing), model_location)
    uncategorised = existing.filter(f"NOT {category.HAS_CATEGORY}").selectExpr(
        "*", "false AS is_new"
    )
    new_products = incoming.join(existing, "product_id", "left_anti").selectExpr(
        "*", "true AS is_new"
    )
    scored = category.score(model, uncategorised.union(new_products))
    return scored.select("product_id", "is_new", "category", "suggested_category")


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2023, 12, 4)
) -> DataFrame:
    """Return each state's forecast and actual order lines for the four weeks from `start`."""
    return demand.demand_forecast(warehouse_of(spark, data_dir), start)


def next_purchase_offers(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five products to each customer with a purchase before `cutoff`."""
    sales = warehouse_of(spark, data_dir).sales
    return offers.next_purchase_offers(
        sales.filter(_is_before("purchase_date", cutoff))
    )


def _is_before(timestamp_col: str, cutoff: date) -> Column:
    """Test for a timestamp before `cutoff`. Nulls give false, so negation selects all other rows."""
    return isnotnull(timestamp_col) & (
        col(timestamp_col) < timestamp_ntz_literal(cutoff)
    )


def _persist_model(
    spark: SparkSession, model: PipelineModel, location: str | None
) -> PipelineModel:
    model.save(location or scratch_folder(spark, "model"))
    return model
