-- uses: fact_sales
SELECT year(purchase_date)::INT AS year, month(purchase_date)::INT AS month, count(*) AS lines,
       sum(price)::DECIMAL(20, 2) AS revenue
FROM fact_sales
GROUP BY ALL
ORDER BY year NULLS FIRST, month
