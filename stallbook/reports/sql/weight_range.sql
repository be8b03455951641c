-- uses: untranslated_products
SELECT max(product_weight_g) AS max_weight_g, min(product_weight_g) AS min_weight_g
FROM untranslated_products
