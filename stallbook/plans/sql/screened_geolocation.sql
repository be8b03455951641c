-- uses: typed_geolocation
SELECT * EXCLUDE (unparsable),
       CASE WHEN unparsable THEN 'unparsable'
            WHEN length(geolocation_city) > 100
                 OR length(geolocation_state) > 2 THEN 'too_long' END AS reason
FROM typed_geolocation
