-- uses: untranslated_products
SELECT product_id, product_weight_g,
       CASE WHEN product_weight_g < 2000 THEN 'light'
            WHEN product_weight_g <= 10000 THEN 'medium'
            ELSE 'heavy' END AS band
FROM untranslated_products
