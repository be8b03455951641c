-- uses: fact_sales
SELECT product_id, count(*) AS lines, sum(price)::DECIMAL(20, 2) AS revenue
FROM fact_sales
GROUP BY product_id
ORDER BY revenue DESC, product_id
