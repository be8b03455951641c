-- uses: untranslated_products
SELECT * REPLACE (if(replace(product_category_name, ' ', '') = '', 'General', product_category_name)
                  AS product_category_name)
FROM untranslated_products
