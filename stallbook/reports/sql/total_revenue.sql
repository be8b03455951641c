-- uses: fact_sales
SELECT sum(price)::DECIMAL(20, 2) AS revenue FROM fact_sales
