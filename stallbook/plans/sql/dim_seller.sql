-- uses: staged_sellers, dim_geo
SELECT * EXCLUDE (seller_state)
FROM staged_sellers SEMI JOIN dim_geo ON seller_zip_code_prefix = zip_code_prefix
