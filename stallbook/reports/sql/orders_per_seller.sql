-- uses: entity_counts, dim_seller
SELECT (((20000 * orders + sellers)
         // nullif(2 * sellers, 0))::BIGINT * 0.0001)::DECIMAL(20, 4) AS orders_per_seller
FROM (SELECT orders, (SELECT count(*) FROM dim_seller) AS sellers FROM entity_counts)
