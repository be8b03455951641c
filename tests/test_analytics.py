"""Check analytics with no SQL equivalent against brute-force results or their error bounds."""

import numpy as np
import pytest

from stallbook.analytics import hubs, logistics, queries, sketches
from stallbook.warehouse import Warehouse
from tests.markets import make_warehouse
from tests.support import (
    as_text,
    rows_of,
    sql_rows,
)


@pytest.fixture(scope="module", params=["dirty_dir", "large_dir"])
def market(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, sql_rows(data_dir, "sales")


def make_demand_warehouse(spark, weighted_positions):
    """Build a warehouse with one zip code in state AA and `lines` sales per (lat, lng, lines)."""
    zips = [(n, "AA", lat, lng) for n, (lat, lng, _) in enumerate(weighted_positions)]
    weights = [lines for *_, lines in weighted_positions]
    sales = [
        {"customer_zip": n} for n, lines in enumerate(weights) for _ in range(lines)
    ]
    return make_warehouse(spark, sales, zips)


def mean_km(lat, lng, points):
    """Return each site's weighted mean haversine distance to `points`, rows of (lat, lng, weight)."""
    site_lat = np.radians(lat)[..., None]
    point_lat = np.radians(points[:, 0])
    lng_term = np.sin(np.radians(np.asarray(lng)[..., None] - points[:, 1]) / 2) ** 2
    haversine = (
        np.sin((site_lat - point_lat) / 2) ** 2
        + np.cos(site_lat) * np.cos(point_lat) * lng_term
    )
    km = 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))
    return np.average(km, axis=-1, weights=points[:, 2])


def grid_search_minimum(points):
    """Return the minimum mean distance found by a coarse-to-fine grid search over the globe."""
    lat, lng, radius = 0, 0, 180
    for _ in range(10):
        offsets = np.linspace(-radius, radius, 21)
        lats, lngs = (
            axis.ravel() for axis in np.meshgrid(lat + offsets, lng + offsets)
        )
        costs = mean_km(lats, lngs, points)
        lat, lng, radius = lats[costs.argmin()], lngs[costs.argmin()], radius / 4
    return costs.min()


def assert_best_site(site, points):
    assert site.lines == points[:, 2].sum()
    assert site.mean_km == pytest.approx(mean_km(site.lat, site.lng, points), rel=1e-6)
    assert site.mean_km <= 1.001 * grid_search_minimum(points)


@pytest.mark.parametrize(
    "positions",
    [
        [(-23.5, -46.6, 60), (-23.5, -46.6, 60)],
        [(0, 0, 51), (1, 1, 50)],
        [(10, 179, 40), (11, -179, 40), (12, 178, 40)],
        [(-20, -50, 60), (20, 130, 59), (60, 10, 30), (-89, 0, 25)],
    ],
    ids=["one place", "on a zip", "date line", "whole globe"],
)
def test_hub_site_median_handles_edge_cases(spark, positions):
    (site,) = hubs.hub_site_median(make_demand_warehouse(spark, positions)).collect()
    assert_best_site(site, np.array(positions, dtype=float))


def test_assigns_one_hub_per_location_when_locations_are_few(spark):
    wh = make_demand_warehouse(
        spark,
        [(0.3, 0.1, 3), (0.1, 0.7, 1), (0.3, 0.1, 4), (0.1, 0.2, 1), (None, 5, 9)],
    )
    clusters_df = hubs.hub_clusters(wh).selectExpr(
        "zip_code_prefix", "hub", "round(hub_lng, 9)"
    )
    assert rows_of(clusters_df) == [(0, 3, 0.1), (1, 2, 0.7), (2, 3, 0.1), (3, 1, 0.2)]
    assert hubs.hub_clusters(make_demand_warehouse(spark, [])).isEmpty()


def test_finds_top_products_when_cardinality_far_exceeds_sketch_size(spark):
    total = 2_000_000
    true_counts = {"hit": 100_000, "just in": 2000, "just out": 999}
    product_dfs = [
        spark.range(n).selectExpr(f"'{name}' AS product_id")
        for name, n in true_counts.items()
    ]
    sales = spark.range(total - sum(true_counts.values())).selectExpr(
        "string(id % 700000) product_id"
    )
    for product_df in product_dfs:
        sales = sales.union(product_df)
    top_products = sketches.approx_top_products(
        Warehouse(*[None] * 4, sales.repartition(12))
    ).collect()
    assert {row.product_id for row in top_products} == {"hit", "just in"}
    for product, lines, total_lines in top_products:
        assert total_lines == total
        assert abs(lines - true_counts[product]) <= 0.0005 * total


def test_estimates_without_sales(spark, empty_dir):
    assert as_text(queries.approx_entity_counts(spark, empty_dir)) == "all 0 0 0 0"
    assert queries.approx_top_products(spark, empty_dir).isEmpty()
    assert queries.copurchase_groups(spark, empty_dir).isEmpty()


def test_correlation_is_null_for_constant_freight_share(spark):
    sales = [
        {"category": str(n), "freight_value": "0.1"}
        for n in (11, 12, 13)
        for _ in range(n)
    ]
    result = logistics.volume_freight_correlation(make_warehouse(spark, sales))
    assert rows_of(result) == [("category", 3, None, None), ("state", 0, None, None)]
