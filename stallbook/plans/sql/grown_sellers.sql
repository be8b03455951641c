-- uses: dim_seller, delivered_sellers, grown_geo
FROM dim_seller
UNION ALL
SELECT * EXCLUDE (seller_state)
FROM delivered_sellers
ANTI JOIN dim_seller USING (seller_id)
SEMI JOIN grown_geo ON seller_zip_code_prefix = zip_code_prefix
