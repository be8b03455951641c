WITH counted(table_name, checked_rows, failures) AS (
    SELECT 'raw_customers', count(*), unnest([
        ('customer_id', 'length', count(*) FILTER (length(customer_id) > 50)),
        ('customer_unique_id', 'not_null', count(*) FILTER (customer_unique_id IS NULL)),
        ('customer_unique_id', 'length', count(*) FILTER (length(customer_unique_id) > 50)),
        ('customer_zip_code_prefix', 'range',
         count(*) FILTER (NOT (customer_zip_code_prefix BETWEEN 0 AND 99999))),
        ('customer_city', 'length', count(*) FILTER (length(customer_city) > 100)),
        ('customer_state', 'length', count(*) FILTER (length(customer_state) > 2))])
    FROM raw_customers
    UNION ALL
    SELECT 'raw_geolocation', count(*), unnest([
        ('geolocation_zip_code_prefix', 'range',
         count(*) FILTER (NOT (geolocation_zip_code_prefix BETWEEN 0 AND 99999))),
        ('geolocation_lat', 'range', count(*) FILTER (NOT (geolocation_lat BETWEEN -90 AND 90))),
        ('geolocation_lng', 'range', count(*) FILTER (NOT (geolocation_lng BETWEEN -180 AND 180))),
        ('geolocation_city', 'length', count(*) FILTER (length(geolocation_city) > 100)),
        ('geolocation_state', 'not_null', count(*) FILTER (geolocation_state IS NULL)),
        ('geolocation_state', 'length', count(*) FILTER (length(geolocation_state) > 2))])
    FROM raw_geolocation
    UNION ALL
    SELECT 'raw_order_items', count(*), unnest([
        ('order_id', 'length', count(*) FILTER (length(order_id) > 50)),
        ('product_id', 'length', count(*) FILTER (length(product_id) > 50)),
        ('seller_id', 'length', count(*) FILTER (length(seller_id) > 50)),
        ('price', 'not_null', count(*) FILTER (price IS NULL)),
        ('price', 'range', count(*) FILTER (NOT (price >= 0))),
        ('freight_value', 'range', count(*) FILTER (NOT (freight_value >= 0)))])
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_payments', count(*), unnest([
        ('order_id', 'length', count(*) FILTER (length(order_id) > 50)),
        ('payment_type', 'length', count(*) FILTER (length(payment_type) > 50))])
    FROM raw_payments
    UNION ALL
    SELECT 'raw_reviews', count(*), unnest([
        ('review_id', 'length', count(*) FILTER (length(review_id) > 50)),
        ('order_id', 'length', count(*) FILTER (length(order_id) > 50))])
    FROM raw_reviews
    UNION ALL
    SELECT 'raw_orders', count(*), unnest([
        ('order_id', 'length', count(*) FILTER (length(order_id) > 50)),
        ('customer_id', 'length', count(*) FILTER (length(customer_id) > 50)),
        ('order_status', 'length', count(*) FILTER (length(order_status) > 20))])
    FROM raw_orders
    UNION ALL
    SELECT 'raw_products', count(*), unnest([
        ('product_id', 'length', count(*) FILTER (length(product_id) > 50)),
        ('product_category_name', 'length', count(*) FILTER (length(product_category_name) > 100)),
        ('product_weight_g', 'range', count(*) FILTER (NOT (product_weight_g > 0)))])
    FROM raw_products
    UNION ALL
    SELECT 'raw_sellers', count(*), unnest([
        ('seller_id', 'length', count(*) FILTER (length(seller_id) > 50)),
        ('seller_zip_code_prefix', 'range',
         count(*) FILTER (NOT (seller_zip_code_prefix BETWEEN 0 AND 99999))),
        ('seller_city', 'length', count(*) FILTER (length(seller_city) > 100)),
        ('seller_state', 'length', count(*) FILTER (length(seller_state) > 2))])
    FROM raw_sellers
    UNION ALL
    SELECT 'raw_translation', count(*), unnest([
        ('product_category_name', 'length', count(*) FILTER (length(product_category_name) > 100)),
        ('product_category_name_english', 'length',
         count(*) FILTER (length(product_category_name_english) > 100))])
    FROM raw_translation
)
SELECT table_name, failures[1] AS column_name, failures[2] AS rule, checked_rows,
       failures[3] AS failed_rows
FROM counted
