-- uses: grown_sales
WITH raw_customers AS (FROM staged_customers UNION ALL FROM delivered_customers),
     raw_geolocation AS (FROM staged_geolocation UNION ALL FROM delivered_geolocation),
     raw_order_items AS (FROM staged_order_items UNION ALL FROM delivered_order_items),
     raw_orders AS (FROM staged_orders UNION ALL FROM delivered_orders),
     raw_products AS (FROM staged_products UNION ALL FROM delivered_products),
     raw_sellers AS (FROM staged_sellers UNION ALL FROM delivered_sellers),
     raw_translation AS (FROM staged_translation UNION ALL FROM delivered_translation),
compared AS (
    SELECT 'dim_geo' AS table_name, zip_code_prefix::VARCHAR AS id, NULL AS order_item_id,
           a.zip_code_prefix IS NULL AS is_new, b.zip_code_prefix IS NULL AS is_gone,
           concat_ws(',',
                     if(a.state IS DISTINCT FROM b.state, 'state', NULL),
                     if(a.lat IS DISTINCT FROM b.lat, 'lat', NULL),
                     if(a.lng IS DISTINCT FROM b.lng, 'lng', NULL)) AS changed,
           NULL AS gain
    FROM grown_geo a FULL JOIN ${dim_geo} b USING (zip_code_prefix)
    UNION ALL
    SELECT 'dim_product' AS table_name, product_id::VARCHAR AS id, NULL AS order_item_id,
           a.product_id IS NULL AS is_new, b.product_id IS NULL AS is_gone,
           concat_ws(',',
                     if(a.product_category_name IS DISTINCT FROM b.product_category_name,
                        'product_category_name', NULL),
                     if(a.product_weight_g IS DISTINCT FROM b.product_weight_g,
                        'product_weight_g', NULL)) AS changed,
           NULL AS gain
    FROM grown_products a FULL JOIN ${dim_product} b USING (product_id)
    UNION ALL
    SELECT 'dim_customer' AS table_name, customer_id::VARCHAR AS id, NULL AS order_item_id,
           a.customer_id IS NULL AS is_new, b.customer_id IS NULL AS is_gone,
           concat_ws(',',
                     if(a.customer_unique_id IS DISTINCT FROM b.customer_unique_id,
                        'customer_unique_id', NULL),
                     if(a.customer_zip_code_prefix IS DISTINCT FROM b.customer_zip_code_prefix,
                        'customer_zip_code_prefix', NULL),
                     if(a.customer_city IS DISTINCT FROM b.customer_city, 'customer_city', NULL)) AS changed,
           NULL AS gain
    FROM grown_customers a FULL JOIN ${dim_customer} b USING (customer_id)
    UNION ALL
    SELECT 'dim_seller' AS table_name, seller_id::VARCHAR AS id, NULL AS order_item_id,
           a.seller_id IS NULL AS is_new, b.seller_id IS NULL AS is_gone,
           concat_ws(',',
                     if(a.seller_zip_code_prefix IS DISTINCT FROM b.seller_zip_code_prefix,
                        'seller_zip_code_prefix', NULL),
                     if(a.seller_city IS DISTINCT FROM b.seller_city, 'seller_city', NULL)) AS changed,
           NULL AS gain
    FROM grown_sellers a FULL JOIN ${dim_seller} b USING (seller_id)
    UNION ALL
    SELECT 'fact_sales' AS table_name, order_id::VARCHAR AS id, order_item_id,
           a.order_id IS NULL AS is_new, b.order_id IS NULL AS is_gone,
           concat_ws(',',
                     if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
                     if(a.product_id IS DISTINCT FROM b.product_id, 'product_id', NULL),
                     if(a.seller_id IS DISTINCT FROM b.seller_id, 'seller_id', NULL),
                     if(a.price IS DISTINCT FROM b.price, 'price', NULL),
                     if(a.freight_value IS DISTINCT FROM b.freight_value, 'freight_value', NULL),
                     if(a.purchase_date IS DISTINCT FROM b.purchase_date, 'purchase_date', NULL)) AS changed,
           coalesce(b.price, 0) - coalesce(a.price, 0) AS gain
    FROM grown_sales a FULL JOIN ${fact_sales} b USING (order_id, order_item_id)
)
SELECT table_name, id, order_item_id,
       CASE WHEN is_new THEN 'only_rebuilt' WHEN is_gone THEN 'only_live' ELSE 'changed' END
           AS difference,
       if(is_new OR is_gone, NULL, changed) AS changed_columns,
       gain::DECIMAL(20, 2) AS revenue_change
FROM compared
WHERE is_new OR is_gone OR changed <> ''
