-- uses: delivered_valid_products, delivered_translation
SELECT product_id,
       CASE WHEN count(t.product_category_name) > 0 THEN min(t.product_category_name_english)
            ELSE p.product_category_name END AS product_category_name,
       product_weight_g
FROM delivered_valid_products p
LEFT JOIN delivered_translation t ON p.product_category_name = t.product_category_name
GROUP BY product_id, p.product_category_name, product_weight_g
