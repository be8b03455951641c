-- uses: sales
SELECT state, count(DISTINCT customer_unique_id) AS people, count(DISTINCT product_id) AS products,
       count(DISTINCT seller_id) AS sellers
FROM sales
GROUP BY state
