-- uses: fact_sales, added_sales
SELECT year(purchase_date)::INT AS year, month(purchase_date)::INT AS month, count(*) AS lines,
       sum(price)::DECIMAL(20, 2) AS revenue, count(*) FILTER (added) AS added_lines
FROM (SELECT purchase_date, price, false AS added FROM fact_sales
      UNION ALL
      SELECT purchase_date, price, true FROM added_sales)
GROUP BY ALL
