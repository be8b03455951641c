-- uses: sales
SELECT CASE WHEN state <> seller_state THEN 'interstate'
            WHEN customer_zip <> seller_zip_code_prefix THEN 'in_state'
            ELSE 'local' END AS reach,
       count(*) AS lines, sum(price)::DECIMAL(20, 2) AS revenue,
       sum(freight_value)::DECIMAL(20, 2) AS freight
FROM sales JOIN dim_seller USING (seller_id)
GROUP BY reach
