-- uses: logistics_diagnosis, demand_centroid
SELECT d.*, c.lat, c.lng,
       (SELECT zip_code_prefix
        FROM dim_geo g
        WHERE g.state = d.state AND g.lat + g.lng + c.lat + c.lng IS NOT NULL
        ORDER BY sin(radians(g.lat - c.lat) / 2) ** 2
                 + cos(radians(g.lat)) * cos(radians(c.lat)) * sin(radians(g.lng - c.lng) / 2) ** 2,
                 zip_code_prefix
        LIMIT 1) AS site_zip,
       (rank() OVER (ORDER BY freight_pct DESC))::INT AS priority
FROM logistics_diagnosis d JOIN demand_centroid c ON c.state = d.state
WHERE diagnosis IN ('review', 'optimizable')
