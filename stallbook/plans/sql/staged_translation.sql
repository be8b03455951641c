SELECT *
FROM raw_translation
WHERE (length(product_category_name) > 100
       OR length(product_category_name_english) > 100) IS NOT TRUE
