SELECT *
FROM raw_geolocation
WHERE (length(geolocation_city) > 100
       OR length(geolocation_state) > 2) IS NOT TRUE
