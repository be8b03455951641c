-- uses: screened_geolocation
SELECT * EXCLUDE (record_id, reason) FROM screened_geolocation WHERE reason IS NULL
