-- uses: sales, delivered_translation
WITH zips AS (
    SELECT customer_id, customer_zip_code_prefix AS new_zip
    FROM customer_corrections SEMI JOIN dim_geo ON customer_zip_code_prefix = zip_code_prefix
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY corrected_at DESC, correction_id DESC) = 1
), names AS (
    SELECT product_id, coalesce(product_category_name, 'General') AS new_name
    FROM product_corrections
    WHERE length(new_name) <= 100
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY corrected_at DESC, correction_id DESC) = 1
), lookup(listed, english) AS (
    FROM delivered_translation
    UNION ALL
    FROM staged_translation WHERE NOT EXISTS (FROM delivered_translation)
), translated AS (
    SELECT product_id, if(count(listed) > 0, min(english), name) AS looked_up
    FROM (SELECT product_id, coalesce(new_name, product_category_name) AS name
          FROM untranslated_products LEFT JOIN names USING (product_id))
    LEFT JOIN lookup ON name = listed
    GROUP BY product_id, name
)
SELECT order_id, order_item_id, customer_id, product_id, price,
       zip_code_prefix AS customer_zip_code_prefix, dim_geo.state,
       if(looked_up NOT IN (SELECT english FROM lookup), 'General', looked_up) AS category,
       sales.state AS old_state, sales.category AS old_category
FROM sales
JOIN translated USING (product_id)
LEFT JOIN zips USING (customer_id)
JOIN dim_geo ON zip_code_prefix = coalesce(new_zip, customer_zip)
