-- uses: staged_orders
SELECT order_status, count(*) AS orders, count(order_approved_at) AS approved,
       count(order_delivered_carrier_date) AS shipped,
       count(order_delivered_customer_date) AS delivered
FROM staged_orders
GROUP BY order_status
