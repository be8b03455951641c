-- uses: date_range, total_revenue, entity_counts, price_range
-- uses: weight_range, monthly_sales, average_order_value, top_sellers
-- uses: orders_per_seller, category_volume, loyal_customers, customers_by_state
-- uses: category_rank_by_state, weight_band_economics, demand_centroid, repeat_rate
-- uses: hourly_demand, state_logistics, logistics_diagnosis, category_scorecard
SELECT report, row_count, lines_sum::BIGINT AS lines_sum,
       revenue_sum::DECIMAL(20, 2) AS revenue_sum
FROM (
    SELECT 'date_range', count(*), NULL, NULL FROM date_range
    UNION ALL
    SELECT 'total_revenue', count(*), NULL, sum(revenue) FROM total_revenue
    UNION ALL
    SELECT 'entity_counts', count(*), NULL, NULL FROM entity_counts
    UNION ALL
    SELECT 'price_range', count(*), NULL, NULL FROM price_range
    UNION ALL
    SELECT 'weight_range', count(*), NULL, NULL FROM weight_range
    UNION ALL
    SELECT 'monthly_sales', count(*), sum(lines), sum(revenue) FROM monthly_sales
    UNION ALL
    SELECT 'average_order_value', count(*), NULL, NULL FROM average_order_value
    UNION ALL
    SELECT 'top_sellers', count(*), NULL, sum(revenue) FROM top_sellers
    UNION ALL
    SELECT 'orders_per_seller', count(*), NULL, NULL FROM orders_per_seller
    UNION ALL
    SELECT 'category_volume', count(*), sum(lines), NULL FROM category_volume
    UNION ALL
    SELECT 'loyal_customers', count(*), NULL, sum(revenue) FROM loyal_customers
    UNION ALL
    SELECT 'customers_by_state', count(*), NULL, NULL FROM customers_by_state
    UNION ALL
    SELECT 'category_rank_by_state', count(*), NULL, NULL FROM category_rank_by_state
    UNION ALL
    SELECT 'weight_band_economics', count(*), sum(lines), sum(revenue) FROM weight_band_economics
    UNION ALL
    SELECT 'demand_centroid', count(*), sum(lines), NULL FROM demand_centroid
    UNION ALL
    SELECT 'repeat_rate', count(*), NULL, NULL FROM repeat_rate
    UNION ALL
    SELECT 'hourly_demand', count(*), sum(lines), NULL FROM hourly_demand
    UNION ALL
    SELECT 'state_logistics', count(*), sum(lines), NULL FROM state_logistics
    UNION ALL
    SELECT 'logistics_diagnosis', count(*), sum(lines), NULL FROM logistics_diagnosis
    UNION ALL
    SELECT 'category_scorecard', count(*), sum(lines), sum(revenue) FROM category_scorecard
) AS totals(report, row_count, lines_sum, revenue_sum)
