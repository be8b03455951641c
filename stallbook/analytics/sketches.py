"""Approximate aggregations that shuffle fixed-size sketches instead of sales rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from stallbook.functions.measures import lines
from stallbook.sources.store import Store
from stallbook.warehouse import Warehouse

MONTHLY_SKETCHES = "monthly_sketches"

_ENTITY_COLUMNS = {
    "orders": "order_id",
    "people": "customer_unique_id",
    "sellers": "seller_id",
}

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# Each scan task produces a sketch. Merge by shard first so no single task receives them all.
_SHARD = "pmod(spark_partition_id(), 512) AS shard"


def store_monthly_sketches(wh: Warehouse, store: Store) -> None:
    """Publish monthly line counts and HyperLogLog sketches of orders, buyers and sellers."""
    # Hash the ids first, because the sketch would otherwise skip empty strings.
    sketches = [
        hll_sketch_agg(xxhash64(column), _REGISTER_BITS).alias(name)
        for name, column in _ENTITY_COLUMNS.items()
    ]
    shards = (
        wh.sales.selectExpr(
            "*", _SHARD, "year(purchase_date) AS y", "month(purchase_date) AS m"
        )
        .groupBy("y", "m", "shard")
        .agg(lines(), *sketches)
    )
    period = expr("nvl2(y, format_string('%04d-%02d', y, m), 'unknown') AS period")
    merged = [hll_union_agg(name).alias(name) for name in _ENTITY_COLUMNS]
    store.replace(
        MONTHLY_SKETCHES, shards.groupBy(period).agg(expr("sum(lines) lines"), *merged)
    )
    store.publish()


def approx_entity_counts(store: Store) -> DataFrame:
    """Estimate distinct orders, buyers and sellers per month and for 'all' from stored sketches."""
    sketches = store.read(MONTHLY_SKETCHES)
    monthly_counts = sketches.selectExpr(
        "period",
        "lines",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in _ENTITY_COLUMNS),
    )
    overall_counts = sketches.selectExpr(
        "'all'",
        "coalesce(sum(lines), 0)",
        *(f"hll_sketch_estimate(hll_union_agg({name}))" for name in _ENTITY_COLUMNS),
    )
    return monthly_counts.union(overall_counts)


def approx_price_quantiles(
    wh: Warehouse,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate price percentiles by category, with relative rank error at most 1/`accuracy`."""
    prices = percentile_approx("price", [p / 100 for p in percentiles], accuracy)
    summary = wh.sales.groupBy("category").agg(
        lines(), lit(list(percentiles)).alias("percent"), prices.alias("price")
    )
    quantiles = summary.select(
        "category", "lines", inline(arrays_zip("percent", "price"))
    )
    return quantiles.select("category", "percent", "lines", "price")


def approx_top_products(wh: Warehouse, min_share: float = 0.001) -> DataFrame:
    """Return every product with at least `min_share` of all lines, and none below half that share.

    A frequent-items sketch with 10/`min_share` counters never undercounts and overcounts by at most
    0.27 * `min_share` of all lines, so filtering estimates at `min_share` meets both guarantees.
    """
    num_counters = round(10 / min_share)
    shards = (
        wh.sales.selectExpr("product_id", _SHARD)
        .groupBy("shard")
        .agg(
            lines(),
            expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
        )
    )
    # Group by a constant so the result is empty when there are no sketches to combine.
    merged = shards.groupBy(lit("all")).agg(
        expr("sum(lines) AS total_lines"),
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    return (
        merged.selectExpr(
            "total_lines", f"inline(approx_top_k_estimate(sketch, {num_counters}))"
        )
        .selectExpr("item AS product_id", "count AS lines", "total_lines")
        .filter(f"lines >= {min_share:.12f} * total_lines")
    )
