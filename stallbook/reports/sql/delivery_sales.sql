-- uses: delivered_order_items, delivered_orders, delivered_customers, delivered_sellers
-- uses: delivered_english_products, delivered_geo
SELECT product_category_name AS category, product_weight_g, price, freight_value
FROM delivered_order_items
JOIN delivered_orders USING (order_id)
JOIN delivered_customers USING (customer_id)
JOIN delivered_sellers USING (seller_id)
JOIN delivered_english_products USING (product_id)
WHERE customer_unique_id IS NOT NULL AND price >= 0 AND coalesce(freight_value, 0) >= 0
  AND customer_zip_code_prefix IN (SELECT zip_code_prefix FROM delivered_geo)
  AND seller_zip_code_prefix IN (SELECT zip_code_prefix FROM delivered_geo)
