-- uses: rejected_lines, added_sales
WITH known_orders AS (
    FROM staged_orders
    UNION ALL
    FROM delivered_orders ANTI JOIN staged_orders USING (order_id)
)
SELECT order_id, order_item_id, customer_id, product_id, seller_id, price, freight_value,
       order_purchase_timestamp AS purchase_date, reason
FROM (FROM rejected_lines ANTI JOIN added_sales USING (order_id, order_item_id))
JOIN known_orders USING (order_id)
SEMI JOIN grown_customers USING (customer_id)
SEMI JOIN grown_products USING (product_id)
SEMI JOIN grown_sellers USING (seller_id)
WHERE price >= 0 AND coalesce(freight_value, 0) >= 0
