-- uses: delivered_products
SELECT product_id, coalesce(product_category_name, 'General') AS product_category_name,
       product_weight_g
FROM delivered_products
WHERE product_weight_g IS NULL OR product_weight_g > 0
