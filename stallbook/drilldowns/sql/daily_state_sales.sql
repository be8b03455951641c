-- uses: sales
SELECT purchase_date::DATE AS day, state, count(*) AS lines, sum(price)::DECIMAL(20, 2) AS revenue
FROM sales
GROUP BY ALL
ORDER BY day NULLS FIRST, state
