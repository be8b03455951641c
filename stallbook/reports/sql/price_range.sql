-- uses: fact_sales
SELECT max(price) AS max_price, min(price) AS min_price FROM fact_sales
