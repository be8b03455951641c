-- uses: delivered_valid_products, screened_products, record_fields
WITH blanks_as_null AS (
    SELECT [nullif(nullif(f, ''), '\N') FOR f IN fields] AS f
    FROM screened_products JOIN record_fields USING (record_id)
    WHERE coalesce(reason, '') NOT IN ('unparsable', 'too_long')
), staged AS (
    SELECT f
    FROM blanks_as_null
    WHERE f[1] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY f[1]
        ORDER BY f[2], f[3]::INT, f[4]::INT, f[5]::INT, f[6]::INT, f[7]::INT, f[8]::INT,
                 f[9]::INT) = 1
)
SELECT 'zero' AS blanks, * FROM delivered_valid_products
UNION ALL
SELECT 'null', f[1], coalesce(f[2], 'General'), f[6]::INT
FROM staged
WHERE f[6] IS NULL OR f[6]::INT > 0
