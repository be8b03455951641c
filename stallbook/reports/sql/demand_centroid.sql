-- uses: sales
WITH totals AS (
    SELECT state, count(*) AS lines,
           (sum(lat) * 100000000)::HUGEINT AS y, nullif(count(lat), 0) * 10000 AS ny,
           (sum(lng) * 100000000)::HUGEINT AS x, nullif(count(lng), 0) * 10000 AS nx
    FROM sales
    GROUP BY state
)
SELECT state,
       (((2 * y + sign(y) * ny) // (2 * ny))::BIGINT * 0.0001)::DECIMAL(7, 4) AS lat,
       (((2 * x + sign(x) * nx) // (2 * nx))::BIGINT * 0.0001)::DECIMAL(7, 4) AS lng,
       lines
FROM totals
WHERE lines > 100
ORDER BY lines DESC, state
