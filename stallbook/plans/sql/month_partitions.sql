-- uses: fact_sales
SELECT (100 * year(purchase_date) + month(purchase_date))::INT AS ym, count(*) AS lines,
       sum(price)::DECIMAL(20, 2) AS revenue,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
FROM fact_sales
GROUP BY ym
