"""Predict freight cost per order line and estimate the savings from a closer depot."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, rank

from stallbook.functions.exact import percent
from stallbook.functions.geo import great_circle_km
from stallbook.functions.measures import TOTAL_TYPE, freight, lines
from stallbook.models import linear
from stallbook.operators.joins import find_hot_keys, salted_join
from stallbook.warehouse import Warehouse

# Volumetric weight divisor: carriers bill bulky parcels at 1 kg per 6000 cubic centimetres.
_CM3_PER_KG = 6000


def examples(wh: Warehouse, products: DataFrame) -> DataFrame:
    """Return every sale with price, parcel and distance features. `products` must be staged."""
    volumes = products.selectExpr(
        "product_id",
        "double(product_length_cm) * product_height_cm * product_width_cm AS volume_cm3",
    )
    hot_keys = find_hot_keys(wh.sales, "product_id")
    return _with_features(
        salted_join(wh.routed_sales, volumes, "product_id", hot_keys, "left")
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit the freight cost model on rows with a known freight value."""
    labelled = training.filter("freight_value IS NOT NULL")
    return linear.fit_robust_regression(labelled, "freight_value")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `predicted_freight`, which is never null or negative."""
    predictions = model.transform(df)
    return predictions.selectExpr(
        *df.columns, "greatest(prediction, 0) AS predicted_freight"
    )


def estimate_depot_savings(
    model: PipelineModel, sales: DataFrame, depots: DataFrame, trunk_rate: float = 0.3
) -> DataFrame:
    """Estimate the freight savings for each depot (state, lat, lng), largest first.

    `sales` is the output of `examples`. An order line destined for the depot's state can be shipped
    to the depot in bulk, at `trunk_rate` times the parcel cost per kilometre, then delivered as a
    parcel. A line is rerouted only if the model predicts a lower cost, and its actual charge is
    reduced by the same proportion as the predicted one. Lines with no charge or distance save
    nothing. Depot operating costs are not included.
    """
    sites = depots.selectExpr("state", "lat AS depot_lat", "lng AS depot_lng")
    # Safe to broadcast: one depot per state, and states cannot outnumber the 100,000 zip codes.
    depot_sales = sales.join(broadcast(sites), "state")
    trunk_km = great_circle_km("seller_lat", "seller_lng", "depot_lat", "depot_lng")
    last_leg_km = great_circle_km("depot_lat", "depot_lng", "lat", "lng")
    direct = score(model, depot_sales).withColumnRenamed(
        "predicted_freight", "direct_freight"
    )
    rerouted = score(
        model,
        _with_features(direct.withColumn("km", trunk_rate * trunk_km + last_leg_km)),
    )
    saving_expr = (
        "freight_value * greatest(0, 1 - try_divide(predicted_freight, direct_freight))"
    )
    return (
        rerouted.groupBy("state", "depot_lat", "depot_lng")
        .agg(
            lines(),
            expr(f"count_if({saving_expr} > 0) AS rerouted_lines"),
            freight(),
            expr(f"CAST(coalesce(sum({saving_expr}), 0) AS {TOTAL_TYPE}) AS saving"),
        )
        .withColumn("saving_pct", percent(col("saving"), col("freight")))
        .withColumn("priority", rank().over(Window.orderBy(desc("saving"))))
        .orderBy("priority", "state")
    )


def _with_features(sales: DataFrame) -> DataFrame:
    kg = "nvl(product_weight_g, 0) / 1000"
    billed_kg = f"greatest({kg}, volume_cm3 / {_CM3_PER_KG})"
    feature_exprs = {
        "x_price": "double(price)",
        "x_kg": kg,
        "x_root_kg": f"sqrt({kg})",
        "x_billed_kg": billed_kg,
        "x_km": "nvl(km, 0)",
        "x_kg_km": f"{billed_kg} * nvl(km, 0)",
        "x_root_kg_km": f"sqrt({billed_kg}) * nvl(km, 0)",
        "x_no_weight": "double(product_weight_g IS NULL)",
        "x_no_distance": "double(km IS NULL)",
    }
    return sales.withColumns({name: expr(sql) for name, sql in feature_exprs.items()})
