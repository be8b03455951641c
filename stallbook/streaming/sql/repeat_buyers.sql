-- uses: dim_customer
SELECT customer_unique_id, count(DISTINCT order_id) AS orders,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM raw_orders JOIN dim_customer USING (customer_id)
WHERE order_id IS NOT NULL
GROUP BY customer_unique_id
HAVING count(DISTINCT order_id) > 1
