-- uses: delivered_geolocation
WITH totals AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_state AS state,
           (sum(geolocation_lat) * 100000000)::HUGEINT AS y,
           nullif(count(geolocation_lat), 0) AS ny,
           (sum(geolocation_lng) * 100000000)::HUGEINT AS x,
           nullif(count(geolocation_lng), 0) AS nx
    FROM delivered_geolocation
    GROUP BY ALL
)
SELECT zip_code_prefix, state,
       (((2 * y + sign(y) * ny) // (2 * ny))::BIGINT * 0.00000001)::DECIMAL(10, 8) AS lat,
       (((2 * x + sign(x) * nx) // (2 * nx))::BIGINT * 0.00000001)::DECIMAL(11, 8) AS lng
FROM totals
WHERE zip_code_prefix BETWEEN 0 AND 99999 AND state IS NOT NULL
  AND (abs(lat) > 90 OR abs(lng) > 180) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY state) = 1
