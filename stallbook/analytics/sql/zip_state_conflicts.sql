-- uses: sales
WITH per_state AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state, count(*) AS n
    FROM staged_geolocation
    WHERE zip IS NOT NULL AND state IS NOT NULL
    GROUP BY ALL
)
SELECT zip AS zip_code_prefix, count(*) AS states, sum(n)::BIGINT AS samples,
       first(state ORDER BY n DESC, state) AS majority_state,
       (SELECT g.state FROM dim_geo g WHERE g.zip_code_prefix = zip) AS chosen_state,
       (SELECT count(*) FROM sales WHERE customer_zip = zip) AS lines
FROM per_state
GROUP BY zip
HAVING count(*) > 1
