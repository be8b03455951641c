WITH cells AS (
    SELECT 'raw_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_geolocation' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_geolocation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_payments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_reviews' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_sellers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sellers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_translation' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_translation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'raw_customers' AS table_name, column_name, column_type FROM (DESCRIBE raw_customers)
    UNION ALL
    SELECT 'raw_geolocation' AS table_name, column_name, column_type FROM (DESCRIBE raw_geolocation)
    UNION ALL
    SELECT 'raw_order_items' AS table_name, column_name, column_type FROM (DESCRIBE raw_order_items)
    UNION ALL
    SELECT 'raw_payments' AS table_name, column_name, column_type FROM (DESCRIBE raw_payments)
    UNION ALL
    SELECT 'raw_reviews' AS table_name, column_name, column_type FROM (DESCRIBE raw_reviews)
    UNION ALL
    SELECT 'raw_orders' AS table_name, column_name, column_type FROM (DESCRIBE raw_orders)
    UNION ALL
    SELECT 'raw_products' AS table_name, column_name, column_type FROM (DESCRIBE raw_products)
    UNION ALL
    SELECT 'raw_sellers' AS table_name, column_name, column_type FROM (DESCRIBE raw_sellers)
    UNION ALL
    SELECT 'raw_translation' AS table_name, column_name, column_type FROM (DESCRIBE raw_translation)
)
SELECT d.table_name, d.column_name, count(c.column_name) AS row_count,
       count(c.column_name) - count(cell) AS null_rows, count(DISTINCT cell) AS distinct_values,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (cell = '') END AS empty_rows,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_length
FROM declared d
LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name, column_type
