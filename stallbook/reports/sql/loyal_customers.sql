-- uses: sales
SELECT customer_unique_id, count(DISTINCT order_id) AS orders, sum(price)::DECIMAL(20, 2) AS revenue
FROM sales
GROUP BY customer_unique_id
HAVING count(DISTINCT order_id) > 1
ORDER BY orders DESC, customer_unique_id
LIMIT 10
