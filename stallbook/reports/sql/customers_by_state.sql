-- uses: sales
SELECT state, count(DISTINCT customer_id) AS customers FROM sales GROUP BY state
