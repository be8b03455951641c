-- uses: typed_customers, typed_geolocation, typed_order_items, typed_payments, typed_reviews
-- uses: typed_orders, typed_products, typed_sellers, typed_translation
WITH checked AS (
    SELECT record_id, unparsable FROM typed_customers
    UNION ALL SELECT record_id, unparsable FROM typed_geolocation
    UNION ALL SELECT record_id, unparsable FROM typed_order_items
    UNION ALL SELECT record_id, unparsable FROM typed_payments
    UNION ALL SELECT record_id, unparsable FROM typed_reviews
    UNION ALL SELECT record_id, unparsable FROM typed_orders
    UNION ALL SELECT record_id, unparsable FROM typed_products
    UNION ALL SELECT record_id, unparsable FROM typed_sellers
    UNION ALL SELECT record_id, unparsable FROM typed_translation
)
SELECT feed, file_name, count(*) FILTER (record_no <> 1) AS records,
       count(*) FILTER (record_no <> 1 AND c.unparsable IS NULL) AS ragged,
       count(*) FILTER (c.unparsable) AS unparsable, count(*) FILTER (NOT c.unparsable) AS typed
FROM csv_records LEFT JOIN checked c USING (record_id)
GROUP BY feed, file_name
