"""Entry points that run each analysis on a data directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics import (
    aftersales,
    baskets,
    buyers,
    hubs,
    logistics,
    sellers,
    sketches,
    trends,
)
from stallbook.plans.build import warehouse_of
from stallbook.plans.staging import staged_export
from stallbook.schema import GEOLOCATION, ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS
from stallbook.session import scratch_folder
from stallbook.sources.store import Store


def state_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by state, with month-over-month and year-over-year growth."""
    return trends.state_monthly_growth(warehouse_of(spark, data_dir))


def peak_hours_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak sales hour for each state and weekday."""
    return trends.peak_hours_by_state(warehouse_of(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales over every combination of month, state and category."""
    return trends.sales_cube(warehouse_of(spark, data_dir))


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, freight and distance by seller state and buyer state."""
    return logistics.shipping_lanes(warehouse_of(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery times and late order counts for each buyer state."""
    orders = staged_export(spark, data_dir, ORDERS)
    return logistics.delivery_performance(warehouse_of(spark, data_dir), orders)


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count end-of-day open, unshipped and overdue orders by state."""
    orders = staged_export(spark, data_dir, ORDERS)
    return logistics.order_backlog(warehouse_of(spark, data_dir), orders)


def zip_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zips that map to multiple states and count the affected sales lines."""
    geolocation = staged_export(spark, data_dir, GEOLOCATION)
    return logistics.zip_state_conflicts(warehouse_of(spark, data_dir), geolocation)


def volume_freight_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate volume with freight share at category and state level."""
    return logistics.volume_freight_correlation(warehouse_of(spark, data_dir))


def hub_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank high-freight states and suggest a hub zip for each."""
    return hubs.hub_priorities(warehouse_of(spark, data_dir))


def hub_site_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of demand for each high-volume state."""
    return hubs.hub_site_median(warehouse_of(spark, data_dir))


def hub_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyer zips around eight hubs, ignoring state borders."""
    return hubs.hub_clusters(warehouse_of(spark, data_dir))


def buyer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's orders with chronological sequence numbers."""
    return buyers.buyer_order_history(warehouse_of(spark, data_dir))


def buyer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's addresses with their validity periods (SCD Type 2)."""
    return buyers.buyer_address_history(warehouse_of(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention by first-purchase cohort."""
    return buyers.retention_cohorts(warehouse_of(spark, data_dir))


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and spend (RFM)."""
    return buyers.buyer_rfm(warehouse_of(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's sales, medium-weight parcel share and revenue rank."""
    return sellers.seller_scorecard(warehouse_of(spark, data_dir))


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of categories bought in the same order."""
    return baskets.category_pairs(warehouse_of(spark, data_dir))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are repeatedly ordered together."""
    return baskets.copurchase_groups(warehouse_of(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed and paid amounts for each order."""
    items, payments = (
        staged_export(spark, data_dir, feed) for feed in (ORDER_ITEMS, PAYMENTS)
    )
    return aftersales.payment_reconciliation(items, payments)


def category_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order review scores by product category."""
    reviews = staged_export(spark, data_dir, REVIEWS)
    return aftersales.category_review_scores(warehouse_of(spark, data_dir), reviews)


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct orders, buyers and sellers."""
    store = Store(spark, scratch_folder(spark, "sketches"))
    sketches.store_monthly_sketches(warehouse_of(spark, data_dir), store)
    return sketches.approx_entity_counts(store)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five price percentiles for each category."""
    return sketches.approx_price_quantiles(warehouse_of(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for roughly 0.1% or more of all sales lines."""
    return sketches.approx_top_products(warehouse_of(spark, data_dir))
