"""Facility location analysis for distribution hubs.

Every job first aggregates sales to line counts per buyer zip. There are at most 100,000 zips, so
the cost of the subsequent searches is independent of sales volume.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rank

from stallbook.analytics import median
from stallbook.functions.geo import EARTH_RADIUS_KM, great_circle_km
from stallbook.reports.regions import (
    LOW_VOLUME_THRESHOLD,
    demand_by_zip,
    demand_centroid,
    logistics_diagnosis,
)
from stallbook.session import checkpoint, ship_package
from stallbook.warehouse import Warehouse

Position = tuple[float, float]

_WEIGHTED_CENTROID = (
    "struct(sum(lat * lines) / sum(lines), sum(lng * lines) / sum(lines)) AS centre"
)


def get_high_freight_states(wh: Warehouse) -> DataFrame:
    """Return the rows of `logistics_diagnosis` that are not classified as efficient."""
    return logistics_diagnosis(wh).where("diagnosis <> 'efficient'")


def hub_priorities(wh: Warehouse) -> DataFrame:
    """Rank high-freight states by freight share and find the zip nearest each demand centroid."""
    states = get_high_freight_states(wh).join(
        demand_centroid(wh).drop("lines"), "state"
    )
    zips = wh.dim_geo.dropna().withColumnsRenamed({"lat": "zip_lat", "lng": "zip_lng"})
    distance_km = great_circle_km("lat", "lng", "zip_lat", "zip_lng")
    nearest = "min_by(zip_code_prefix, struct(km, zip_code_prefix)) FILTER (WHERE km IS NOT NULL)"
    return (
        states.join(zips, "state", "left")
        .withColumn("km", distance_km)
        .groupBy(*states.columns)
        .agg(expr(f"{nearest} AS site_zip"))
        .withColumn("priority", rank().over(Window.orderBy(desc("freight_pct"))))
    )


def hub_site_median(wh: Warehouse, above: int = LOW_VOLUME_THRESHOLD) -> DataFrame:
    """Compute the geometric median of demand for each state with more than `above` geocoded lines.

    Unlike the centroid, the median is robust to outliers such as remote or wrongly geocoded buyers.
    """
    ship_package(wh.sales.sparkSession)

    def compute_state_median(zips: pd.DataFrame) -> pd.DataFrame:
        zips = zips.sort_values("zip_code_prefix")
        lat, lng, mean_angle = median.spherical_median(
            zips[["lat", "lng"]].to_numpy(), zips["lines"].to_numpy()
        )
        row = (
            zips["state"].iloc[0],
            zips["lines"].sum(),
            lat,
            lng,
            mean_angle * EARTH_RADIUS_KM,
        )
        return pd.DataFrame([row])

    schema = "state string, lines bigint, lat double, lng double, mean_km double"
    sites = (
        _get_geocoded_demand(wh)
        .groupBy("state")
        .applyInPandas(compute_state_median, schema)
    )
    return sites.where(col("lines") > above)


def hub_clusters(wh: Warehouse, k: int = 8, tolerance: float = 0.005) -> DataFrame:
    """Assign each buyer zip to the nearest of `k` hubs, using k-means weighted by line count.

    Distances are in degrees. Hubs are initialized at the centroids of the `k` busiest states, and
    the cost never increases. Converges when each hub is within `tolerance` of its cluster centroid.
    """
    zips = checkpoint(_get_geocoded_demand(wh))
    states = zips.groupBy("state").agg(
        expr(_WEIGHTED_CENTROID), F.sum("lines").alias("lines")
    )
    hubs = sorted(
        {tuple(row.centre) for row in states.orderBy(desc("lines"), "state").take(k)}
    )
    while hubs:
        clusters = (
            _assign_nearest_hub(zips, hubs)
            .groupBy("hub")
            .agg(
                expr(_WEIGHTED_CENTROID),
                expr(
                    "max(struct(lines * squared_distance AS cost, lat, lng)) AS worst"
                ),
                expr("min(lat) < max(lat) OR min(lng) < max(lng) AS divisible"),
            )
            .collect()
        )
        # Reseed missing hubs and empty clusters at the highest-cost zips.
        candidates = sorted(
            (row.worst for row in clusters if row.divisible), reverse=True
        )
        new_hubs = [(point.lat, point.lng) for point in candidates[: k - len(clusters)]]
        max_shift = max(math.dist(hubs[row.hub - 1], row.centre) for row in clusters)
        if max_shift <= tolerance and not new_hubs and len(clusters) == len(hubs):
            break
        hubs = sorted({*(tuple(row.centre) for row in clusters), *new_hubs})
    return _assign_nearest_hub(zips, hubs).select(
        "zip_code_prefix", "lines", "hub", "hub_lat", "hub_lng"
    )


def _get_geocoded_demand(wh: Warehouse) -> DataFrame:
    return (
        demand_by_zip(wh)
        .dropna()
        .selectExpr(
            "customer_zip AS zip_code_prefix",
            "state",
            "lines",
            "double(lat) AS lat",
            "double(lng) AS lng",
        )
    )


def _assign_nearest_hub(zips: DataFrame, hubs: list[Position]) -> DataFrame:
    hub_structs = ", ".join(f"struct({lat!r}D, {lng!r}D)" for lat, lng in hubs)
    nearest = f"""array_min(transform(
        CAST(array({hub_structs}) AS array<struct<lat: double, lng: double>>),
        (site, index) -> struct(pow(lat - site.lat, 2) + pow(lng - site.lng, 2) AS squared_distance,
                                index + 1 AS hub, site.lat AS hub_lat, site.lng AS hub_lng)))"""
    return zips.selectExpr("*", f"inline(array({nearest}))")
