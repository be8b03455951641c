-- uses: sales
SELECT round(lat, 1)::DECIMAL(11, 8) AS lat, round(lng, 1)::DECIMAL(11, 8) AS lng, count(*) AS lines
FROM sales
GROUP BY 1, 2
