-- uses: fact_sales, dim_product
SELECT 'dim_geo' AS table_name, count(*) AS row_count FROM dim_geo
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
