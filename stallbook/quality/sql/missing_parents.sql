WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'raw_order_items', 'order_id', c.order_id::VARCHAR
    FROM raw_order_items c
    ANTI JOIN raw_orders p ON c.order_id = p.order_id
    UNION ALL
    SELECT 'raw_order_items', 'product_id', c.product_id::VARCHAR
    FROM raw_order_items c
    ANTI JOIN raw_products p ON c.product_id = p.product_id
    UNION ALL
    SELECT 'raw_order_items', 'seller_id', c.seller_id::VARCHAR
    FROM raw_order_items c
    ANTI JOIN raw_sellers p ON c.seller_id = p.seller_id
    UNION ALL
    SELECT 'raw_orders', 'customer_id', c.customer_id::VARCHAR
    FROM raw_orders c
    ANTI JOIN raw_customers p ON c.customer_id = p.customer_id
    UNION ALL
    SELECT 'raw_customers', 'customer_zip_code_prefix', c.customer_zip_code_prefix::VARCHAR
    FROM raw_customers c
    ANTI JOIN raw_geolocation p ON c.customer_zip_code_prefix = p.geolocation_zip_code_prefix
    UNION ALL
    SELECT 'raw_sellers', 'seller_zip_code_prefix', c.seller_zip_code_prefix::VARCHAR
    FROM raw_sellers c
    ANTI JOIN raw_geolocation p ON c.seller_zip_code_prefix = p.geolocation_zip_code_prefix
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
