-- uses: staged_products
SELECT coalesce(product_category_name, 'General') AS category, count(*) AS products
FROM staged_products
GROUP BY category
