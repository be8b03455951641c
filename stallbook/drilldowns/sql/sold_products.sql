-- uses: dim_product, fact_sales
FROM dim_product WHERE product_id IN (SELECT product_id FROM fact_sales)
