-- uses: sales
SELECT *, (rank() OVER (PARTITION BY month ORDER BY lines DESC))::INT AS rank
FROM (SELECT date_trunc('month', purchase_date)::DATE AS month, state, count(*) AS lines
      FROM sales
      GROUP BY ALL)
