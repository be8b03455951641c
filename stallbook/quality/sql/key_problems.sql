WITH keys(table_name, id, order_item_id, is_null, row_count, versions) AS (
    SELECT 'raw_customers', customer_id, NULL::INT, customer_id IS NULL,
           count(*), count(DISTINCT t)
    FROM raw_customers t GROUP BY customer_id
    UNION ALL
    SELECT 'raw_order_items', order_id, order_item_id, order_id IS NULL OR order_item_id IS NULL,
           count(*), count(DISTINCT t)
    FROM raw_order_items t GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'raw_orders', order_id, NULL::INT, order_id IS NULL,
           count(*), count(DISTINCT t)
    FROM raw_orders t GROUP BY order_id
    UNION ALL
    SELECT 'raw_products', product_id, NULL::INT, product_id IS NULL,
           count(*), count(DISTINCT t)
    FROM raw_products t GROUP BY product_id
    UNION ALL
    SELECT 'raw_sellers', seller_id, NULL::INT, seller_id IS NULL,
           count(*), count(DISTINCT t)
    FROM raw_sellers t GROUP BY seller_id
)
SELECT table_name, id, order_item_id, if(is_null, 'null_key', 'repeated_key') AS problem,
       row_count, versions
FROM keys
WHERE is_null OR row_count > 1
