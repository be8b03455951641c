from functools import partial

import pytest

from stallbook.reports import people, products, regions, run, sales
from stallbook.session import settings
from stallbook.sources.store import Store
from tests.markets import make_warehouse
from tests.support import LARGE_DATA_SETTINGS, as_text, final_plan, rows_of

# Expected values were calculated by hand from the tiny dataset.
ORDERED_CASES = [
    (sales.date_range, "2018-02-10 10:30:00 2017-01-15 10:05:00"),
    (sales.total_revenue, "900.02"),
    (sales.entity_counts, "4 4 2"),
    (sales.price_range, "300.00 20.00"),
    (products.weight_range, "10001 500"),
    (sales.monthly_sales, "2017 1 5 440.00; 2017 2 3 420.00; 2018 2 1 40.02"),
    (sales.average_order_value, "225.01"),
    (people.top_sellers, "s2 2 500.00; s1 4 400.02"),
    (people.orders_per_seller, "1.3333"),
    (people.loyal_customers, "u1 2 440.00"),
    (
        products.weight_band_economics,
        "light 280.02 4 70.01 9.25 11.67; medium 300.00 3 100.00 16.67 14.29; "
        "heavy 320.00 2 160.00 35.00 17.95",
    ),
    (
        partial(regions.demand_centroid, above=0),
        "SP -22.8857 -46.8000 7; MG -19.9000 -43.9000 1; RJ -22.9000 -43.2000 1",
    ),
    (people.repeat_rate, "3 1 33.33"),
    (sales.hourly_demand, "10 5; 0 3; 23 1"),
    (
        partial(regions.logistics_diagnosis, above=0),
        "RJ 1 20.00 review; MG 1 14.89 optimizable; SP 7 13.00 efficient",
    ),
    (
        partial(products.category_scorecard, above=0),
        "furniture 2 500.00 heavy 11.50 250.00; beauty 4 300.00 medium 11.76 75.00; "
        "General 3 100.02 light 14.53 33.34",
    ),
]
UNORDERED_CASES = [
    (
        partial(products.category_volume, low=3, high=3),
        "beauty 4 high; General 3 normal; furniture 2 low",
    ),
    (regions.customers_by_state, "SP 2; RJ 1; MG 1"),
    (
        regions.category_rank_by_state,
        "SP beauty 2 1; SP furniture 2 1; SP General 1 3; RJ General 1 1; MG General 1 1",
    ),
    (
        regions.state_logistics,
        "SP 7 117.14 17.50 13.00; RJ 1 40.00 10.00 20.00; MG 1 40.02 7.00 14.89",
    ),
]


@pytest.mark.parametrize(("report", "expected"), ORDERED_CASES)
def test_ordered_reports(tiny, report, expected):
    assert as_text(report(tiny)) == expected


@pytest.mark.parametrize(("report", "expected"), UNORDERED_CASES)
def test_unordered_reports(tiny, report, expected):
    assert sorted(as_text(report(tiny)).split("; ")) == sorted(expected.split("; "))


def test_reports_without_sales(spark):
    empty_wh = make_warehouse(spark, [])
    results = {name: as_text(report(empty_wh)) for name, report in run.REPORTS.items()}
    assert {name: text for name, text in results.items() if text} == {
        "date_range": "None None",
        "total_revenue": "None",
        "entity_counts": "0 0 0",
        "price_range": "None None",
        "weight_range": "None None",
        "average_order_value": "None",
        "orders_per_seller": "None",
        "repeat_rate": "0 None None",
    }


def test_default_thresholds_are_exclusive(spark):
    sizes = (10, 11, 100, 101, 999, 1000, 5000, 5001)
    rows = [{"category": str(n), "state": str(n)} for n in sizes for _ in range(n)]
    wh = make_warehouse(spark, rows)
    volumes = (
        products.category_volume(wh)
        .filter("lines > 500")
        .orderBy("lines")
        .select("volume")
    )
    assert as_text(volumes) == "low; normal; normal; high"
    assert rows_of(products.category_scorecard(wh), "lines")[0] == (11,)
    assert rows_of(regions.demand_centroid(wh), "lines", "lat")[0] == (101, None)
    assert rows_of(regions.logistics_diagnosis(wh), "lines")[0] == (101,)


def test_top_sellers_breaks_ties_by_lowest_id(spark):
    wh = make_warehouse(
        spark, [{"seller_id": seller_id} for seller_id in "kjihgfedcba"]
    )
    assert (
        "".join(row.seller_id for row in people.top_sellers(wh).collect())
        == "abcdefghij"
    )


def test_freight_share_is_null_when_state_total_is_zero(spark):
    wh = make_warehouse(spark, [{"price": 0, "freight_value": 0}])
    assert as_text(regions.logistics_diagnosis(wh, above=0)) == "AA 1 None efficient"


def test_mean_weight_is_rounded_before_banding(spark):
    weights = [("a", 1999), ("a", 2000), ("b", 10000), ("b", 10001), ("c", None)]
    wh = make_warehouse(
        spark, [{"category": c, "product_weight_g": g} for c, g in weights]
    )
    bands = products.category_scorecard(wh, above=0).select("category", "band")
    assert as_text(bands) == "a medium; b heavy; c heavy"


def test_reports_avoid_shuffle_joins_and_python_udfs(spark, tiny):
    with settings(spark, LARGE_DATA_SETTINGS):
        plans = "".join(final_plan(report(tiny)) for report in run.REPORTS.values())
    for node in (
        "SortMergeJoin",
        "ShuffledHashJoin",
        "Cartesian",
        "NestedLoop",
        "Python",
    ):
        assert node not in plans


def test_report_prunes_unused_columns(tiny):
    plan = final_plan(sales.hourly_demand(tiny))
    assert "ReadSchema: struct<purchase_date:timestamp_ntz>" in plan


def test_rerun_overwrites_reports(spark, tiny_store, tiny, tmp_path):
    output = str(tmp_path / "reports")
    first_run = run.run_reports(spark, tiny_store.root, output)
    for name, report in run.REPORTS.items():
        assert rows_of(first_run.read(name)) == rows_of(report(tiny))
        assert (tmp_path / "reports" / name).is_dir()
    assert spark.sql("SELECT sum(lines) FROM state_logistics").first()[0] == 9
    assert Store(spark, tiny_store.root).version == tiny_store.version

    tiny_store.clear("fact_sales")
    tiny_store.publish()
    totals = run.control_totals(
        run.run_reports(spark, tiny_store.root, output)
    ).collect()
    assert len(totals) == 20
    assert ("monthly_sales", 0, None, None) in totals
