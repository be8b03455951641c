-- uses: sales
SELECT state, category, count(DISTINCT order_id) AS orders,
       (rank() OVER (PARTITION BY state ORDER BY count(DISTINCT order_id) DESC))::INT AS rank
FROM sales
GROUP BY state, category
