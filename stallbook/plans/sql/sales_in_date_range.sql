-- uses: fact_sales
FROM fact_sales
WHERE purchase_date BETWEEN TIMESTAMP '2023-10-15 00:00:00' AND TIMESTAMP '2023-12-14 23:59:59'
