-- uses: sales
SELECT category, seller_state, count(*) AS lines, sum(price)::DECIMAL(20, 2) AS revenue
FROM sales
GROUP BY ALL
