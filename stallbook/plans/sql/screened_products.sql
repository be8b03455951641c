-- uses: typed_products
WITH checked AS (
    SELECT *,
           CASE WHEN unparsable THEN 'unparsable'
                WHEN length(product_id) > 50
                     OR length(product_category_name) > 100 THEN 'too_long'
                WHEN product_id IS NULL THEN 'null_key' END AS fault
    FROM typed_products
)
SELECT * EXCLUDE (unparsable, fault),
       coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'repeated_key' END) AS reason
FROM checked
WINDOW rivals AS (
    PARTITION BY product_id, fault
    ORDER BY product_category_name, product_name_lenght, product_description_lenght,
             product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
             product_width_cm, record_id)
