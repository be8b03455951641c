-- uses: fact_sales
SELECT count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT seller_id) AS sellers
FROM fact_sales
