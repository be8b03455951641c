SELECT DISTINCT order_id, order_item_id, customer_id, product_id, seller_id, price, freight_value,
       order_purchase_timestamp AS purchase_date
FROM raw_order_items JOIN raw_orders USING (order_id)
WHERE shipping_limit_date BETWEEN purchase_date AND purchase_date + INTERVAL 30 DAY
