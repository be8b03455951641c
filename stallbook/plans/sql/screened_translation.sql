-- uses: typed_translation
SELECT * EXCLUDE (unparsable),
       CASE WHEN unparsable THEN 'unparsable'
            WHEN length(product_category_name) > 100
                 OR length(product_category_name_english) > 100 THEN 'too_long' END AS reason
FROM typed_translation
