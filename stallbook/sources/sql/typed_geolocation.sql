-- uses: record_values
SELECT record_id,
       integers[1] AS geolocation_zip_code_prefix,
       try_cast(numbers[2] AS DECIMAL(10, 8)) AS geolocation_lat,
       try_cast(numbers[3] AS DECIMAL(11, 8)) AS geolocation_lng,
       texts[4] AS geolocation_city,
       texts[5] AS geolocation_state,
       (geolocation_zip_code_prefix IS NULL AND has_number[1])
           OR (geolocation_lat IS NULL AND has_number[2])
           OR (geolocation_lng IS NULL AND has_number[3]) AS unparsable
FROM record_values
WHERE feed = 'geolocation'
