-- uses: dim_product, weight_band_economics
SELECT dim_product.*
FROM dim_product JOIN product_bands USING (product_id)
WHERE band = (SELECT band
              FROM weight_band_economics
              WHERE freight_pct IS NOT NULL
              ORDER BY freight_pct, list_position(['light', 'medium', 'heavy'], band)
              LIMIT 1)
