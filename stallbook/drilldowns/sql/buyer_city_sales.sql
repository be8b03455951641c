-- uses: sales
SELECT state, customer_city, count(*) AS lines, sum(price)::DECIMAL(20, 2) AS revenue
FROM sales JOIN dim_customer USING (customer_id)
GROUP BY ALL
