"""Test drill-downs, analytics and data quality checks against hand-calculated results."""

from datetime import date, timedelta
from functools import partial

import pytest

from stallbook.analytics import baskets, buyers, hubs, logistics, trends
from stallbook.analytics import queries as analytics
from stallbook.drilldowns import catalogue, orders, periods, places, sellers
from stallbook.quality import queries as quality
from stallbook.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from tests.markets import TINY, make_df, line, product, make_warehouse, write_market
from tests.support import as_text

# The TINY dataset extended with cities, a blank category, order timestamps, payments and reviews.
MARKET = TINY | {
    CUSTOMERS: [
        (*row[:3], None if row[0] == "c4" else "Alfa") for row in TINY[CUSTOMERS]
    ],
    SELLERS: [("s1", 1001, "Alfa"), ("s2", 2002), ("s3", 3003, "Alfa"), ("s4", 9999)],
    PRODUCTS: [*TINY[PRODUCTS], product("p8", " ", 3)],
    ORDERS: [(*TINY[ORDERS][0], "2017-01-16", "2017-01-17"), *TINY[ORDERS][1:]],
    PAYMENTS: [
        *[("o1", 1, "card", 2, "460.00")] * 2,
        ("o2", 1, "card", 1, "50.01"),
        ("o3", 1, "wallet", None, "400.00"),
        ("o8", 1, "wallet", 3, None),
    ],
    REVIEWS: [
        ("r1", "o1", 5, None, None, None, "2017-01-20 09:00"),
        ("r2", "o1", 2, None, None, None, "2017-01-20 09:00"),
        ("r3", "o3", 4, None, None, None, "2017-02-05 23:59"),
        ("r4", "o3", 9),
    ],
}


def filtered_query(condition, query, *columns):
    """Wrap a query to filter its rows and optionally select a subset of columns."""
    return lambda *args: query(*args).filter(condition).select(*columns or "*")


WORKED_EXAMPLES = {
    "listed_categories": (
        catalogue.listed_categories,
        "beleza 3; moveis 2; General 1; outros 1;   1",
    ),
    "blank_categories_defaulted": (
        filtered_query("product_id > 'p3'", catalogue.blank_categories_defaulted),
        "p4 moveis 10001; p5 General None; p6 outros 500; p8 General 3",
    ),
    "looked_up_products": (
        filtered_query("product_id > 'p3'", catalogue.looked_up_products),
        "p4 furniture 10001; p5 General None; p6 outros 500; p8   3",
    ),
    "lost_categories": (catalogue.lost_categories, "outros 1;   1"),
    "cheapest_parcel_products": (
        catalogue.cheapest_parcel_products,
        "p1 beauty 1999; p6 General 500; p8 General 3",
    ),
    "sold_products": (
        filtered_query("true", catalogue.sold_products, "product_id"),
        "p1; p2; p3; p4; p5; p6",
    ),
    "category_revenue_shares": (
        catalogue.category_revenue_shares,
        "beauty 300.00 33.33; furniture 500.00 55.55; General 100.02 11.11",
    ),
    "category_ranges": (
        filtered_query("category = 'General'", catalogue.category_ranges),
        "General 20.00 40.02 500 500 2017-01-31 23:59:59 2018-02-10 10:30:00",
    ),
    "category_mean_weights": (
        catalogue.category_mean_weights,
        "beauty 2000; furniture 10001; General 252",
    ),
    "freight_per_kilogram": (
        catalogue.freight_per_kilogram,
        "beauty 5.00; furniture 3.25; General 17.00",
    ),
    "all_sales": (
        filtered_query("price < 41", orders.all_sales),
        "o2 1 c2 p6 s1 40.00 10.00 2017-01-31 23:59:59;"
        " o3 3 c3 p5 s1 20.00 None 2017-02-01 00:00:00;"
        " o4 1 c4 p6 s1 40.02 7.00 2018-02-10 10:30:00",
    ),
    "described_sales": (
        filtered_query("price = 300", orders.described_sales),
        "o3 2 c3 p4 s2 300.00 35.00 2017-02-01 00:00:00 u2 SP RJ furniture 10001",
    ),
    "invoice_lines": (
        filtered_query("goods <= 40", orders.invoice_lines),
        "o2 1 2017-01-31 40.00 50.00; o3 3 2017-02-01 20.00 20.00",
    ),
    "line_freight_shares": (
        filtered_query("order_id = 'o3'", orders.line_freight_shares),
        "o3 1 110.00 9.09; o3 2 335.00 10.45; o3 3 None None",
    ),
    "price_histogram": (
        orders.price_histogram,
        "0 3 100.02; 50 2 100.00; 100 2 200.00; 200 1 200.00; 300 1 300.00",
    ),
    "order_totals": (
        orders.order_totals,
        "o1 SP 4 400.00 60.00; o2 RJ 1 40.00 10.00; o3 SP 3 420.00 45.00; o4 MG 1 40.02 7.00",
    ),
    "order_sizes": (orders.order_sizes, "1 2; 3 1; 4 1"),
    "largest_orders": (
        partial(orders.largest_orders, k=3),
        "o3 SP 3 420.00 45.00; o1 SP 4 400.00 60.00; o4 MG 1 40.02 7.00",
    ),
    "above_average_orders": (orders.above_average_orders, "SP o3 420.00 410.00"),
    "split_orders": (orders.split_orders, "o1 2; o3 2"),
    "spend_per_person": (orders.spend_per_person, "3 300.01 440.00"),
    "order_progress": (orders.order_progress, "delivered 4 1 1 0; canceled 1 0 0 0"),
    "takings_by_payment_type": (
        orders.takings_by_payment_type,
        "card 510.01; wallet 400.00",
    ),
    "typical_payments": (
        orders.typical_payments,
        "card 255.01 1.50; wallet 400.00 3.00",
    ),
    "yearly_sales": (periods.yearly_sales, "2017 8 860.00; 2018 1 40.02"),
    "seasonal_sales": (periods.seasonal_sales, "1 5 440.00; 2 4 460.02"),
    "review_hours": (periods.review_hours, "9 2; 23 1; None 1"),
    "buyer_city_sales": (
        places.buyer_city_sales,
        "SP Alfa 7 820.00; RJ Alfa 1 40.00; MG None 1 40.02",
    ),
    "demand_grid": (
        filtered_query("lines > 3", places.demand_grid),
        "-23.60000000 -46.70000000 4",
    ),
    "shipment_reach": (
        places.shipment_reach,
        "local 3 200.00 30.00; in_state 2 120.00 10.00; interstate 4 580.02 82.00",
    ),
    "state_markets": (places.state_markets, "SP 2 5 2; RJ 1 1 1; MG 1 1 1"),
    "seller_activity": (
        sellers.seller_activity,
        "s1 1001 Alfa 7 2018-02-10 10:30:00; s2 2002 None 2 2017-02-01 00:00:00;"
        " s3 3003 Alfa 0 None",
    ),
    "seller_city_sales": (sellers.seller_city_sales, "Alfa 7 400.02; None 2 500.00"),
    "sellers_per_category": (
        sellers.sellers_per_category,
        "beauty 1; furniture 1; General 1",
    ),
    "category_origins": (
        sellers.category_origins,
        "beauty SP 4 300.00; furniture RJ 2 500.00; General SP 3 100.02",
    ),
    "seller_parcel_mix": (
        sellers.seller_parcel_mix,
        "s1 light 4 light; s1 medium 2 light; s1 heavy 1 light;"
        " s2 medium 1 heavy; s2 heavy 1 heavy",
    ),
    "sales_cube": (
        filtered_query("level >= 6", analytics.sales_cube),
        "7 None None None 9 4 900.02 122.00; 6 None None beauty 4 2 300.00 40.00;"
        " 6 None None furniture 2 2 500.00 65.00; 6 None None General 3 3 100.02 17.00",
    ),
    "shipping_lanes": (
        filtered_query(
            "mean_km > 300",
            analytics.shipping_lanes,
            "seller_state",
            "buyer_state",
            "freight_pct",
        ),
        "RJ SP 11.50; SP RJ 20.00; SP MG 14.89",
    ),
    "zip_state_conflicts": (analytics.zip_state_conflicts, "2002 2 2 RJ RJ 1"),
    "buyer_order_history": (
        filtered_query(
            "true",
            analytics.buyer_order_history,
            "order_id",
            "total",
            "order_no",
            "gap_days",
        ),
        "o1 460.00 1 None; o2 50.00 2 16; o3 465.00 1 None; o4 47.02 1 None",
    ),
    "buyer_rfm": (
        analytics.buyer_rfm,
        "u1 375 2 440.00 1 4 4; u2 374 1 420.00 2 1 2; u3 0 1 40.02 4 1 1",
    ),
    "seller_scorecard": (
        analytics.seller_scorecard,
        "s2 RJ 2 2 500.00 50.00 1 55.55; s1 SP 4 7 400.02 28.57 2 100.00;"
        " s3 MG 0 0 0.00 None 3 100.00",
    ),
    "payment_reconciliation": (
        filtered_query(
            "order_id NOT IN ('o5', 'o9')", analytics.payment_reconciliation
        ),
        "o1 460.00 460.00 1 settled; o2 50.00 50.01 1 overpaid; o3 465.00 400.00 1 underpaid;"
        " o4 69.02 None 0 no_payment; o8 None 0.00 1 no_lines",
    ),
    "category_review_scores": (
        analytics.category_review_scores,
        "beauty 2 2 1 3.00; furniture 2 2 1 3.00; General 3 1 0 4.00",
    ),
}


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("worked"), MARKET)


def assert_rows(df, expected):
    assert sorted(as_text(df).split("; ")) == sorted(expected.split("; "))


def sales(spark, columns, *rows, zips=()):
    return make_warehouse(
        spark, [dict(zip(columns.split(), row)) for row in rows], zips
    )


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_returns_expected_rows(spark, market_dir, name):
    query, expected = WORKED_EXAMPLES[name]
    assert_rows(query(spark, market_dir), expected)


def test_ordered_queries_return_sorted_rows(spark, dirty_dir):
    daily_rows = periods.daily_state_sales(spark, dirty_dir).collect()
    daily_sort_keys = [(row.day or date.min, row.state) for row in daily_rows]
    assert len(daily_sort_keys) > 100 and daily_sort_keys == sorted(daily_sort_keys)
    product_rows = catalogue.products_by_revenue(spark, dirty_dir).collect()
    product_sort_keys = [(-row.revenue, row.product_id) for row in product_rows]
    assert len(product_sort_keys) > 100 and product_sort_keys == sorted(
        product_sort_keys
    )


def test_handles_freight_that_is_zero_null_at_or_above_price(spark, monkeypatch):
    wh = sales(spark, "price freight_value", (5, 0), (5, None), (5, 5), (5, "5.01"))
    for module in (orders, places):
        monkeypatch.setattr(module, "warehouse_of", lambda *_: wh)
    assert (
        as_text(orders.freight_heavy_lines(spark, "").select("freight_value")) == "5.01"
    )
    assert as_text(places.free_shipping(spark, "")) == "AA 4 1 1"


def test_tied_states_share_a_rank_and_leave_a_gap(spark, monkeypatch):
    monkeypatch.setattr(
        periods, "warehouse_of", lambda *_: sales(spark, "state", *"AABBC")
    )
    assert_rows(
        periods.state_rank_by_month(spark, "").drop("month"), "A 2 1; B 2 1; C 1 3"
    )


def test_monthly_growth_fills_missing_months_and_computes_year_over_year(spark):
    wh = sales(
        spark,
        "purchase_date price",
        ("2022-01-31", 8),
        ("2022-03-01", 4),
        ("2023-01-01", 9),
    )
    growth_df = trends.state_monthly_growth(wh).drop("state")
    assert growth_df.count() == 13
    assert_rows(
        growth_df.filter("month(month) < 4"),
        "2022-01-01 1 8.00 8.00 None None; 2022-02-01 0 0.00 8.00 -100.00 None;"
        " 2022-03-01 1 4.00 12.00 None None; 2023-01-01 1 9.00 21.00 None 12.50",
    )


def test_peak_hour_breaks_ties_by_earliest_hour(spark):
    monday_purchases = [
        (f"2023-01-02 {hour}:00",) for hour in ("20", "20", "09", "09", "11")
    ]
    wh = sales(spark, "purchase_date", *monday_purchases, (None,))
    assert as_text(trends.peak_hours_by_state(wh)) == "AA 1 5 9 2 40.00"


@pytest.mark.parametrize(
    ("count", "expected"), [(10, "12 10 5.50 9 2"), (11, "13 11 6.00 10 3")]
)
def test_delivery_time_p90_at_rank_boundary(spark, count, expected):
    purchase_date = date(2023, 1, 1)
    delivery_dates = [
        purchase_date + timedelta(days) for days in (*range(1, count + 1), -1)
    ] + [None]
    estimated_date = purchase_date + timedelta(8)
    rows = [
        (f"o{n}", None, None, purchase_date, None, None, day, estimated_date)
        for n, day in enumerate(delivery_dates)
    ]
    wh = make_warehouse(spark, [{}] * len(rows))
    result_df = logistics.delivery_performance(wh, make_df(spark, ORDERS, rows))
    assert as_text(result_df.drop("state", "freight_pct")) == expected


def test_order_backlog_daily_counts(spark):
    timestamps = [None, *(f"2023-01-0{day} 12:00" for day in range(1, 5))]
    order_timelines = [
        (None, 1, 2, 4, 3),
        ("placed", 1, 0, 0, 0),
        ("canceled", 2, 0, 0, 1),
        ("x", 4, 0, 4, 1),
    ]
    rows = [
        (
            f"o{n}",
            None,
            status,
            timestamps[purchase_day],
            None,
            *(timestamps[day] for day in milestone_days),
        )
        for n, (status, purchase_day, *milestone_days) in enumerate(order_timelines)
    ]
    backlog_df = logistics.order_backlog(
        make_warehouse(spark, [{}] * 4), make_df(spark, ORDERS, rows)
    )
    assert (
        as_text(backlog_df.orderBy("day").drop("state", "day"))
        == "2 2 2 0; 0 2 1 0; 0 2 1 1; 1 1 1 0"
    )


def test_returning_to_previous_zip_creates_new_address_version(spark):
    purchases = [("u", 1, "2023-01-01"), ("u", 1, "2023-01-02"), ("u", 2, "2023-01-03")]
    purchases += [("u", 1, "2023-01-03"), ("u", 2, None), ("v", 2, "2023-01-05")]
    wh = sales(
        spark,
        "customer_unique_id customer_zip purchase_date",
        *purchases,
        zips=[(1, "A"), (2, "B")],
    )
    history_df = buyers.buyer_address_history(wh)
    assert_rows(
        history_df.selectExpr(
            *history_df.columns[:4], "day(valid_from)", "day(valid_to)", "orders"
        ),
        "u 1 1 A 1 3 2; u 2 2 B 3 3 1; u 3 1 A 3 None 1; v 1 2 B 5 None 1",
    )


def test_retention_cohorts_omit_months_without_returning_buyers(spark):
    purchases = [
        *((buyer_id, "2022-12-31") for buyer_id in "uvw"),
        ("u", "2023-02-01"),
        ("u", "2023-02-28"),
    ]
    cohorts_df = buyers.retention_cohorts(
        sales(spark, "customer_unique_id purchase_date", *purchases)
    )
    assert_rows(cohorts_df, "2022-12-01 0 3 3 100.00 3.00; 2022-12-01 2 1 3 33.33 2.00")


def test_category_pairs_count_an_order_once(spark):
    wh = sales(
        spark, "order_id category", "1a", "1a", "1b", "2a", "3c", "4c", ("4", None)
    )
    assert as_text(baskets.category_pairs(wh)) == "a b 1 2 1 2.0"


def test_hub_priorities_rank_high_freight_states_and_select_nearest_zip(spark):
    rows = (
        [("A", 1, 1)] * 80
        + [("A", 3, 1)] * 80
        + [("B", 4, "0.16")] * 101
        + [("C", 5, 0)] * 101
    )
    zips = [
        (1, "A", 0, 0),
        (2, "A", 0, 4),
        (3, "A", 0, 10),
        (4, "B", 0, 5),
        (5, "C", 9, 9),
    ]
    ranked_df = hubs.hub_priorities(
        sales(spark, "state customer_zip freight_value", *rows, zips=zips)
    )
    assert_rows(
        ranked_df.select("state", "freight_pct", "diagnosis", "site_zip", "priority"),
        "A 50.00 review 2 1; B 13.79 optimizable 4 2",
    )


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory):
    market = {
        SELLERS: [
            ("s", 1, ""),
            ("s", 1, ""),
            ("s", -1, "é" * 100, "ABC"),
            (None, None),
        ],
        GEOLOCATION: [(1, "90", "180.1")],
        ORDER_ITEMS: [
            line("o", None, None, "s", None),
            line("o", 1, None, "S", "0", "-0.01"),
        ],
    }
    return write_market(tmp_path_factory.mktemp("faulty"), market)


VIOLATION_COLUMNS = ("column_name", "checked_rows", "failed_rows")


@pytest.mark.parametrize(
    ("check", "expected"),
    [
        (
            quality.check_primary_keys,
            "raw_sellers s None repeated_key 3 2; raw_sellers None None null_key 1 1;"
            " raw_order_items o None null_key 1 1",
        ),
        (
            quality.check_foreign_keys,
            "raw_order_items order_id o 2; raw_order_items seller_id S 1;"
            " raw_sellers seller_zip_code_prefix -1 1",
        ),
        (
            filtered_query(
                "failed_rows > 0", quality.check_required_values, *VIOLATION_COLUMNS
            ),
            "geolocation_state 1 1; price 2 1",
        ),
        (
            filtered_query("failed_rows > 0", quality.check_ranges, *VIOLATION_COLUMNS),
            "geolocation_lng 1 1; freight_value 2 1; seller_zip_code_prefix 4 1",
        ),
        (
            filtered_query(
                "failed_rows > 0", quality.check_lengths, *VIOLATION_COLUMNS
            ),
            "seller_state 4 1",
        ),
        (
            filtered_query("column_name = 'price'", quality.check_column_rules),
            "raw_order_items price not_null 2 1; raw_order_items price range 2 0",
        ),
        (
            filtered_query(
                "column_name IN ('seller_city', 'price', 'review_id')",
                quality.profile_feeds,
            ),
            "raw_sellers seller_city 4 1 2 2 100; raw_order_items price 2 1 1 None None;"
            " raw_reviews review_id 0 0 0 0 None",
        ),
    ],
)
def test_quality_checks_detect_injected_violations(spark, faulty_dir, check, expected):
    assert_rows(check(spark, faulty_dir), expected)
