-- uses: dim_product, delivered_english_products
FROM dim_product
UNION ALL
FROM delivered_english_products ANTI JOIN dim_product USING (product_id)
