-- uses: fact_sales
SELECT hour(purchase_date)::INT AS hour, count(*) AS lines
FROM fact_sales
GROUP BY ALL
ORDER BY lines DESC, hour NULLS FIRST
