-- uses: fact_sales
SELECT seller_id, count(DISTINCT order_id) AS orders, sum(price)::DECIMAL(20, 2) AS revenue
FROM fact_sales
GROUP BY seller_id
ORDER BY revenue DESC, seller_id
LIMIT 10
