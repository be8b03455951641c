-- uses: fact_sales
SELECT seller_city, count(*) AS lines, sum(price)::DECIMAL(20, 2) AS revenue
FROM fact_sales JOIN dim_seller USING (seller_id)
GROUP BY seller_city
