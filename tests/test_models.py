"""Models are evaluated on held-out data against a naive baseline."""

import random
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr

from stallbook.models import (
    category,
    freight,
    linear,
    queries,
    repeat_buyer,
    review_text,
)
from stallbook.models.demand import demand_forecast
from stallbook.models.offers import next_purchase_offers
from stallbook.plans.build import warehouse_of
from stallbook.plans.staging import staged_export
from stallbook.schema import DIM_PRODUCT, PRODUCTS, REVIEWS
from stallbook.session import settings
from tests.markets import make_df, product, make_warehouse
from tests.support import LARGE_DATA_SETTINGS, measure_shuffle_bytes, rows_of, sql_rows

CUTOFF = "2023-10-01"


@pytest.fixture(scope="module")
def sales(large_dir):
    return sql_rows(large_dir, "sales")


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_freight_model_error_scales_with_amounts(spark, sample_dir, monkeypatch):
    def compute_mae():
        scored = queries.freight_model(spark, sample_dir)
        return scored.selectExpr("avg(abs(freight_value - predicted_freight))").first()[
            0
        ]

    baseline_mae = compute_mae()
    wh = warehouse_of(spark, sample_dir)
    scaled_cols = {name: col(name) * 100 for name in ("price", "freight_value")}
    monkeypatch.setattr(
        queries,
        "warehouse_of",
        lambda *_: replace(wh, sales=wh.sales.withColumns(scaled_cols)),
    )
    assert compute_mae() == pytest.approx(100 * baseline_mae)


def test_robust_regression_tolerates_outliers(spark):
    df = spark.range(2000).selectExpr(
        "double(id % 50) AS x_km", "5 + 2 * x_km AS charge"
    )
    outliers = spark.sql("VALUES (1e9, 7), (3, 1e8)")
    model = linear.fit_robust_regression(df.union(outliers), "charge")
    assert (
        model.transform(df).selectExpr("max(abs(prediction - charge))").first()[0] < 3
    )


def test_fit_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(linear, "_MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="converge"):
        linear.fit_logistic_regression(
            spark.range(50).selectExpr("double(id) AS x_n"), "x_n > 9", penalty=1e-3
        )


def test_late_delivery_model_meets_auc_threshold(spark, large_dir):
    scored = queries.late_delivery_model(spark, large_dir).toPandas().dropna()
    assert len(scored) >= 5000
    assert area_under_roc(scored.late, scored.risk) >= 0.7


def test_repeat_purchase_window_is_exactly_ninety_days(spark):
    second_orders = {"a": "2023-04-01 00:00:00", "b": "2023-04-01 00:00:01", "c": None}
    purchases = [{"customer_unique_id": name} for name in second_orders]
    purchases += [
        {"customer_unique_id": n, "purchase_date": t} for n, t in second_orders.items()
    ]
    examples = repeat_buyer.examples(make_warehouse(spark, purchases))
    labels = dict(rows_of(examples, "customer_unique_id", "returned"))
    assert labels == {"a": True, "b": False, "c": False}


def test_saved_text_model_ignores_case_and_does_not_truncate(
    spark, large_dir, tmp_path
):
    location = str(tmp_path / "model")
    scored = queries.review_text_model(
        spark, large_dir, model_location=location
    ).toPandas()
    assert area_under_roc(scored.unhappy, scored.risk) >= 0.8

    model = PipelineModel.load(location)
    reviews = review_text.score(
        model, review_text.examples(staged_export(spark, large_dir, REVIEWS))
    )
    praise, complaint = reviews.selectExpr(
        "min_by(x_text, risk)", "max_by(x_text, risk)"
    ).first()
    long_praise = f"{praise} " * 2000
    texts = [complaint, complaint.upper(), long_praise, long_praise + complaint]
    new_reviews = make_df(
        spark,
        REVIEWS,
        [(str(n), None, 3, None, t, CUTOFF) for n, t in enumerate(texts)],
    )
    risks = (
        review_text.score(model, review_text.examples(new_reviews))
        .orderBy("review_id")
        .collect()
    )
    assert risks[0].risk == risks[1].risk > 0.5
    assert risks[2].risk < risks[3].risk


@pytest.mark.parametrize(("name", "suggestion"), [("toys", "toys"), ("General", None)])
def test_category_model_trained_on_minimal_data_can_be_saved(
    spark, tmp_path, name, suggestion
):
    examples = category.build_examples(
        make_df(spark, DIM_PRODUCT, [("p", name)]),
        make_df(spark, PRODUCTS, [product("p", name, 0)]),
    )
    category.fit(examples).save(str(tmp_path / "model"))
    scored = category.score(PipelineModel.load(str(tmp_path / "model")), examples)
    assert rows_of(scored, "suggested_category") == [(suggestion,)]


def test_forecast_captures_weekly_seasonality_and_ignores_spikes_and_future_data(spark):
    start = date(2023, 12, 4)
    counts = {t: 2 if t % 7 >= 5 else 6 for t in range(-70, 0)} | {-17: 200, 3: 500}
    rows = [
        {"purchase_date": start + timedelta(t)}
        for t, n in counts.items()
        for _ in range(n)
    ]
    forecast = (
        demand_forecast(make_warehouse(spark, rows), start, days=7)
        .orderBy("day")
        .collect()
    )
    assert [day.forecast_lines for day in forecast] == pytest.approx(
        [6, 6, 6, 6, 6, 2, 2]
    )


def test_forecast_uses_prior_year_sales(spark):
    start = date(2023, 12, 4)
    rows = [{"purchase_date": start - timedelta(days)} for days in range(1, 400)]
    baseline, with_extra_sale = (
        demand_forecast(make_warehouse(spark, history), start, days=1)
        .first()
        .forecast_lines
        for history in (rows, [*rows, rows[363]])
    )
    assert baseline == pytest.approx(1) and with_extra_sale != pytest.approx(1)


def test_offers_use_purchases_far_apart_in_time(spark):
    histories = {f"fan{n}": ["tent", f"own{n}a", f"own{n}b", "pegs"] for n in range(3)}
    histories |= {f"other{n}": ["soap"] for n in range(9)} | {"new": ["tent"]}
    rows = [
        {
            "customer_unique_id": customer,
            "product_id": item,
            "purchase_date": f"202{year}-01-01",
        }
        for customer, products in histories.items()
        for year, item in enumerate(products)
    ]
    offers = next_purchase_offers(make_warehouse(spark, rows).sales, k=1)
    assert ("new", 1, "pegs") in rows_of(offers)


def test_long_ids_do_not_change_offers_or_inflate_large_shuffles(spark):
    def run_offers(width):
        def padded_id_sql(id_expr):
            return f"concat(lpad({id_expr}, 3, '0'), left(sha2(string({id_expr}), 512), {width}))"

        history = spark.range(3000, numPartitions=1).selectExpr(
            f"{padded_id_sql('id % 300')} AS customer_unique_id",
            f"{padded_id_sql('pmod(hash(id), 900)')} AS product_id",
            "id AS purchase_date",
            "id AS order_id",
            "1 AS order_item_id",
        )
        offers = []
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: offers.extend(rows_of(next_purchase_offers(history, k=1)))
        )
        return [
            (customer[:3], rank, offer[:3]) for customer, rank, offer in offers
        ], shuffle_bytes

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        (short_offers, short_bytes), (long_offers, long_bytes) = run_offers(
            0
        ), run_offers(97)
    assert len(short_offers) == 300
    assert long_offers == short_offers
    # A purchase's two IDs may be shuffled a few times, but not once per association rule.
    assert long_bytes - short_bytes < 3 * 3000 * 2 * 97


def test_customers_owning_most_products_are_offered_the_remaining_ones(spark):
    catalogue = [f"p{n:03}" for n in range(300)]
    owned = {
        "all": catalogue,
        "most": catalogue[:-3],
        "many": catalogue[:200],
        "one": ["p150"],
    }
    rows = [
        {"customer_unique_id": customer, "product_id": product_id}
        for customer, products in owned.items()
        for product_id in products
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        offers = next_purchase_offers(make_warehouse(spark, rows).sales).toPandas()
    for customer, products in owned.items():
        actual = offers[offers.customer_unique_id == customer]
        eligible = set(catalogue) - set(products)
        assert sorted(actual["rank"]) == list(range(1, min(5, len(eligible)) + 1))
        assert actual.product_id.is_unique and set(actual.product_id) <= eligible


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (queries.freight_model, "predicted_freight", np.finfo(float).max),
        (queries.demand_forecast, "forecast_lines", np.finfo(float).max),
        (queries.late_delivery_model, "risk", 1),
        (queries.repeat_buyer_model, "score", 1),
        (queries.review_text_model, "risk", 1),
    ],
)
def test_models_handle_dirty_and_empty_input(
    spark, dirty_dir, empty_dir, query, column, highest
):
    predictions = query(spark, dirty_dir).select(column).toPandas()[column]
    assert len(predictions) and predictions.between(0, highest).all()
    assert query(spark, empty_dir).isEmpty()


def test_held_out_freight_does_not_leak_into_training(spark, sample_dir, monkeypatch):
    def get_predictions():
        scored = queries.freight_model(spark, sample_dir).toPandas()
        return scored.set_index(
            ["order_id", "order_item_id"]
        ).predicted_freight.sort_index()

    baseline = get_predictions()
    wh = warehouse_of(spark, sample_dir)
    inflated = expr(f"if(to_date(purchase_date) < '{CUTOFF}', freight_value, 500)")
    modified_wh = replace(wh, sales=wh.sales.withColumn("freight_value", inflated))
    monkeypatch.setattr(queries, "warehouse_of", lambda *_: modified_wh)
    pd.testing.assert_series_equal(get_predictions(), baseline)


def test_depot_savings_match_known_tariff(spark):
    """Freight is 10 plus 1 per degree. An in-state depot only saves on the distant seller's lines."""
    rng = random.Random(0)
    zips = [(1, "AA", 0, 0), (2, "BB", 0, 10), (3, "BB", 0, 4)]
    routes = [(1, 1, "AA", 10), (2, 1, "AA", 20), (2, 3, "BB", 16)]
    columns = ("seller_zip", "customer_zip", "state", "freight_value")
    rows = [
        dict(zip(columns, route), price=rng.randrange(99)) for route in routes * 100
    ]
    examples = freight.examples(
        make_warehouse(spark, rows, zips), make_df(spark, PRODUCTS, [])
    )
    depot = spark.sql("SELECT 'AA' AS state, 0D AS lat, 0D AS lng")
    (result,) = freight.estimate_depot_savings(
        freight.fit(examples), examples, depot, 0.3
    ).collect()
    assert (result.lines, result.rerouted_lines, result.freight) == (200, 100, 3000)
    assert float(result.saving) == pytest.approx(100 * 7, rel=0.01)
