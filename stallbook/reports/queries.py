"""Entry points that run each report on a data directory with default thresholds.

The directory's warehouse is built on first use and then reused; see `get_or_build_store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.labels import register_weight_band
from stallbook.plans.build import get_or_build_store, warehouse_of
from stallbook.plans.queries import untranslated_products
from stallbook.reports import people, products, regions, run, sales
from stallbook.session import scratch_folder
from stallbook.sources.catalog import register_view


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and earliest purchase timestamps."""
    return sales.date_range(warehouse_of(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of all order line prices."""
    return sales.total_revenue(warehouse_of(spark, data_dir))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct orders, customer IDs and sellers with at least one sale."""
    return sales.entity_counts(warehouse_of(spark, data_dir))


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum order line prices."""
    return sales.price_range(warehouse_of(spark, data_dir))


def weight_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum product weights. Requires only the product feed."""
    return products.weight_extremes(untranslated_products(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line count and revenue per month."""
    return sales.monthly_sales(warehouse_of(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average revenue per order."""
    return sales.average_order_value(warehouse_of(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue."""
    return people.top_sellers(warehouse_of(spark, data_dir))


def orders_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of orders to sellers, including sellers with no sales."""
    return people.orders_per_seller(warehouse_of(spark, data_dir))


def category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per category and classify the volume as low, normal or high."""
    return products.category_volume(warehouse_of(spark, data_dir))


def loyal_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repeat customers by order count."""
    return people.loyal_customers(warehouse_of(spark, data_dir))


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customer IDs with a sale, grouped by state."""
    return regions.customers_by_state(warehouse_of(spark, data_dir))


def category_rank_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by order count within each state."""
    return regions.category_rank_by_state(warehouse_of(spark, data_dir))


def weight_band_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and freight per weight band (light, medium, heavy)."""
    return products.weight_band_economics(warehouse_of(spark, data_dir))


def demand_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand centroid of each high-volume state."""
    return regions.demand_centroid(warehouse_of(spark, data_dir))


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of unique customers with more than one order."""
    return people.repeat_rate(warehouse_of(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by hour of day."""
    return sales.hourly_demand(warehouse_of(spark, data_dir))


def state_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the `state_logistics` view of price and freight metrics per state."""
    report_df = regions.state_logistics(warehouse_of(spark, data_dir))
    return register_view("state_logistics", report_df)


def logistics_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the freight share of each high-volume state in the `state_logistics` view."""
    return regions.diagnose_states(state_logistics(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the `category_scorecard` view of key metrics per category."""
    report_df = products.category_scorecard(warehouse_of(spark, data_dir))
    return register_view("category_scorecard", report_df)


def product_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's weight band, computed by the `weight_band` SQL function."""
    register_weight_band(spark)
    return untranslated_products(spark, data_dir).selectExpr(
        "product_id", "product_weight_g", "weight_band(product_weight_g) AS band"
    )


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all twenty reports and return the control totals of the output."""
    warehouse_path = get_or_build_store(spark, data_dir).root
    return run.control_totals(
        run.run_reports(spark, warehouse_path, scratch_folder(spark, "reports"))
    )


def scorecard_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the CSV delivery alone and return its category scorecard."""
    return run.scorecard_from_csv(spark, data_dir, scratch_folder(spark, "warehouse"))
