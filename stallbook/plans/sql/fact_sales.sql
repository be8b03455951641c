-- uses: staged_order_items, staged_orders, dim_customer, untranslated_products, dim_seller
SELECT order_id, order_item_id, customer_id, product_id, seller_id, price, freight_value,
       order_purchase_timestamp AS purchase_date
FROM staged_order_items
JOIN staged_orders USING (order_id)
SEMI JOIN dim_customer USING (customer_id)
SEMI JOIN untranslated_products USING (product_id)
SEMI JOIN dim_seller USING (seller_id)
WHERE price >= 0 AND coalesce(freight_value, 0) >= 0
