-- uses: fact_sales
FROM fact_sales WHERE price < freight_value
