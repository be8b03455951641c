SELECT *
FROM raw_sellers
WHERE (length(seller_id) > 50
       OR length(seller_city) > 100
       OR length(seller_state) > 2) IS NOT TRUE
  AND seller_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY seller_id
    ORDER BY seller_zip_code_prefix, seller_city, seller_state) = 1
