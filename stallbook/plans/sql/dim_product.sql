-- uses: looked_up_products, staged_translation
SELECT product_id,
       CASE WHEN product_category_name NOT IN (
                SELECT product_category_name_english FROM staged_translation) THEN 'General'
            ELSE product_category_name END AS product_category_name,
       product_weight_g
FROM looked_up_products
