-- uses: typed_sellers
WITH checked AS (
    SELECT *,
           CASE WHEN unparsable THEN 'unparsable'
                WHEN length(seller_id) > 50
                     OR length(seller_city) > 100
                     OR length(seller_state) > 2 THEN 'too_long'
                WHEN seller_id IS NULL THEN 'null_key' END AS fault
    FROM typed_sellers
)
SELECT * EXCLUDE (unparsable, fault),
       coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'repeated_key' END) AS reason
FROM checked
WINDOW rivals AS (
    PARTITION BY seller_id, fault
    ORDER BY seller_zip_code_prefix, seller_city, seller_state, record_id)
