-- uses: dim_geo, delivered_geo
FROM dim_geo
UNION ALL
FROM delivered_geo ANTI JOIN dim_geo USING (zip_code_prefix)
