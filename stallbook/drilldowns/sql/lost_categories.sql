-- uses: looked_up_products
SELECT product_category_name, count(*) AS products
FROM looked_up_products
WHERE product_category_name NOT IN (SELECT product_category_name_english FROM staged_translation)
  AND product_category_name <> 'General'
GROUP BY product_category_name
