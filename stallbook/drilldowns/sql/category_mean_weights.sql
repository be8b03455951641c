-- uses: dim_product
SELECT product_category_name,
       ((2 * sum(product_weight_g) + count(product_weight_g))
         // nullif(2 * count(product_weight_g), 0))::INT AS avg_weight_g
FROM dim_product
GROUP BY product_category_name
