-- uses: delivered_order_items, delivered_orders, grown_customers, grown_products, grown_sellers
-- uses: fact_sales
SELECT order_id, order_item_id, customer_id, product_id, seller_id, price, freight_value,
       order_purchase_timestamp AS purchase_date, customer_unique_id, state,
       product_category_name AS category,
       (price >= 0 AND coalesce(freight_value, 0) >= 0) IS NOT TRUE AS bad_amount,
       EXISTS (FROM fact_sales f
               WHERE f.order_id = i.order_id AND f.order_item_id = i.order_item_id) AS stored_key
FROM delivered_order_items i
JOIN delivered_orders USING (order_id)
JOIN grown_customers USING (customer_id)
JOIN grown_products USING (product_id)
JOIN grown_sellers USING (seller_id)
JOIN grown_geo ON zip_code_prefix = customer_zip_code_prefix
