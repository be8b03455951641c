-- uses: fact_sales
SELECT year(purchase_date)::INT AS year, count(*) AS lines, sum(price)::DECIMAL(20, 2) AS revenue
FROM fact_sales
GROUP BY ALL
