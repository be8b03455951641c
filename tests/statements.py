"""Map each built-in query to the name of its equivalent SQL statement."""

from stallbook.analytics import queries as analytics
from stallbook.drilldowns import catalogue, orders, periods, places, sellers
from stallbook.plans import queries as plans
from stallbook.quality import queries as quality
from stallbook.reports import queries as reports
from stallbook.sources import queries as sources
from stallbook.streaming import queries as streaming

STATEMENTS = {
    sources.record_fields: "record_fields",
    sources.typed_order_lines: "typed_order_items",
    plans.load_staging: "staging_account",
    plans.quarantined_records: "quarantined_records",
    plans.load_reviews: "delivered_reviews",
    plans.products_by_blank_policy: "products_by_blank_policy",
    plans.staged_order_lines: "staged_order_items",
    plans.staged_orders: "staged_orders",
    plans.drop_staging: "dropped_staging",
    plans.dim_geo: "dim_geo",
    plans.untranslated_products: "untranslated_products",
    plans.dim_customer: "dim_customer",
    plans.dim_seller: "dim_seller",
    plans.dim_product: "dim_product",
    plans.dim_product_folded: "dim_product_folded",
    plans.fact_sales: "fact_sales",
    plans.rejected_lines: "rejected_lines",
    plans.reconcile_counts: "reconciled_counts",
    plans.build_warehouse: "described_sales",
    plans.resume_warehouse_build: "resumed_row_counts",
    plans.warehouse_catalog: "warehouse_row_counts",
    plans.incremental_load: "added_sales",
    plans.replay_rejected_lines: "recovered_lines",
    plans.refresh_monthly_sales: "refreshed_monthly_sales",
    plans.append_new_customers: "appended_customers",
    plans.append_daily_sales: "daily_batches",
    plans.upsert_orders: "merged_orders",
    plans.write_by_month: "month_partitions",
    plans.sales_date_lookup: "sales_in_date_range",
    plans.publish_sql_warehouse: "published_objects",
    plans.replay_delivered_lines: "pending_lines",
    plans.correct_dimensions: "corrected_sales",
    plans.reconcile_rebuild: "rebuild_differences",
    plans.live_sales_by_date: "live_sales_in_date_range",
    quality.check_primary_keys: "key_problems",
    quality.check_foreign_keys: "missing_parents",
    quality.check_column_rules: "rule_failures",
    quality.check_required_values: "missing_required_values",
    quality.check_ranges: "values_out_of_range",
    quality.check_lengths: "texts_too_long",
    quality.profile_feeds: "column_profiles",
    reports.date_range: "date_range",
    reports.total_revenue: "total_revenue",
    reports.entity_counts: "entity_counts",
    reports.price_range: "price_range",
    reports.weight_range: "weight_range",
    reports.monthly_sales: "monthly_sales",
    reports.average_order_value: "average_order_value",
    reports.top_sellers: "top_sellers",
    reports.orders_per_seller: "orders_per_seller",
    reports.category_volume: "category_volume",
    reports.loyal_customers: "loyal_customers",
    reports.customers_by_state: "customers_by_state",
    reports.category_rank_by_state: "category_rank_by_state",
    reports.weight_band_economics: "weight_band_economics",
    reports.demand_centroid: "demand_centroid",
    reports.repeat_rate: "repeat_rate",
    reports.hourly_demand: "hourly_demand",
    reports.state_logistics: "state_logistics",
    reports.logistics_diagnosis: "logistics_diagnosis",
    reports.category_scorecard: "category_scorecard",
    reports.product_bands: "product_bands",
    reports.run_reports: "control_totals",
    reports.scorecard_from_csv: "delivery_scorecard",
    analytics.state_monthly_growth: "state_monthly_growth",
    analytics.peak_hours_by_state: "peak_hours_by_state",
    analytics.sales_cube: "sales_cube",
    analytics.shipping_lanes: "shipping_lanes",
    analytics.delivery_performance: "delivery_performance",
    analytics.zip_state_conflicts: "zip_state_conflicts",
    analytics.volume_freight_correlation: "volume_freight_correlation",
    analytics.hub_priorities: "hub_priorities",
    analytics.buyer_order_history: "buyer_order_history",
    analytics.retention_cohorts: "retention_cohorts",
    analytics.buyer_rfm: "buyer_rfm",
    analytics.seller_scorecard: "seller_scorecard",
    analytics.category_pairs: "category_pairs",
    analytics.payment_reconciliation: "payment_reconciliation",
    analytics.category_review_scores: "category_review_scores",
    analytics.order_backlog: "order_backlog",
    analytics.buyer_address_history: "buyer_address_history",
    streaming.csv_ingest: "file_account",
    streaming.fact_sales: "fact_sales",
    streaming.monthly_sales: "monthly_sales",
    streaming.state_logistics: "diagnosed_states",
    streaming.hourly_orders: "hourly_orders",
    streaming.order_line_join: "matched_lines",
    streaming.repeat_buyers: "repeat_buyers",
    orders.all_sales: "fact_sales",
    orders.order_totals: "order_totals",
    orders.invoice_lines: "invoice_lines",
    orders.freight_heavy_lines: "freight_heavy_lines",
    catalogue.cheapest_parcel_products: "cheapest_parcel_products",
    places.shipment_reach: "shipment_reach",
    catalogue.category_revenue_shares: "category_revenue_shares",
    orders.order_sizes: "order_sizes",
    orders.above_average_orders: "above_average_orders",
    sellers.seller_city_sales: "seller_city_sales",
    orders.described_sales: "described_sales",
    places.buyer_city_sales: "buyer_city_sales",
    sellers.seller_activity: "seller_activity",
    catalogue.sold_products: "sold_products",
    catalogue.lost_categories: "lost_categories",
    catalogue.category_ranges: "category_ranges",
    orders.takings_by_payment_type: "takings_by_payment_type",
    orders.typical_payments: "typical_payments",
    orders.order_progress: "order_progress",
    sellers.sellers_per_category: "sellers_per_category",
    places.state_markets: "state_markets",
    sellers.category_origins: "category_origins",
    orders.price_histogram: "price_histogram",
    orders.split_orders: "split_orders",
    places.free_shipping: "free_shipping",
    orders.spend_per_person: "spend_per_person",
    catalogue.freight_per_kilogram: "freight_per_kilogram",
    periods.state_rank_by_month: "state_rank_by_month",
    periods.daily_state_sales: "daily_state_sales",
    catalogue.products_by_revenue: "products_by_revenue",
    orders.largest_orders: "largest_orders",
    periods.yearly_sales: "yearly_sales",
    periods.seasonal_sales: "seasonal_sales",
    periods.review_hours: "review_hours",
    places.demand_grid: "demand_grid",
    catalogue.listed_categories: "listed_categories",
    orders.line_freight_shares: "line_freight_shares",
    catalogue.category_mean_weights: "category_mean_weights",
    sellers.seller_parcel_mix: "seller_parcel_mix",
    catalogue.looked_up_products: "looked_up_products",
    catalogue.blank_categories_defaulted: "blank_categories_defaulted",
}
