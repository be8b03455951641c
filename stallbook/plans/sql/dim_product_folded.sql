-- uses: untranslated_products, staged_translation
WITH lookup AS (
    SELECT lower(strip_accents(product_category_name)) AS folded,
           product_category_name_english AS english
    FROM staged_translation
), looked_up AS (
    SELECT product_id, product_weight_g,
           if(count(folded) > 0, min(english), product_category_name) AS category
    FROM untranslated_products
    LEFT JOIN lookup ON folded = lower(strip_accents(product_category_name))
    GROUP BY product_id, product_weight_g, product_category_name
)
SELECT product_id,
       if(lower(strip_accents(category)) NOT IN (SELECT lower(strip_accents(english)) FROM lookup),
          'General', category) AS product_category_name,
       product_weight_g
FROM looked_up
