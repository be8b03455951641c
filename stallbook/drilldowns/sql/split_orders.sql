-- uses: fact_sales
SELECT order_id, count(DISTINCT seller_id) AS sellers
FROM fact_sales
GROUP BY order_id
HAVING sellers > 1
