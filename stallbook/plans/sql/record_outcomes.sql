-- uses: screened_customers, screened_geolocation, screened_order_items, screened_payments
-- uses: screened_reviews, screened_orders, screened_products, screened_sellers
-- uses: screened_translation, record_fields, feed_names
SELECT record_id, 'ragged' AS reason FROM record_fields JOIN feed_names USING (feed) WHERE ragged
UNION ALL SELECT record_id, reason FROM screened_customers
UNION ALL SELECT record_id, reason FROM screened_geolocation
UNION ALL SELECT record_id, reason FROM screened_order_items
UNION ALL SELECT record_id, reason FROM screened_payments
UNION ALL SELECT record_id, reason FROM screened_reviews
UNION ALL SELECT record_id, reason FROM screened_orders
UNION ALL SELECT record_id, reason FROM screened_products
UNION ALL SELECT record_id, reason FROM screened_sellers
UNION ALL SELECT record_id, reason FROM screened_translation
