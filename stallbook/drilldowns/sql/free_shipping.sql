-- uses: sales
SELECT state, count(*) AS lines, count(*) FILTER (freight_value = 0) AS free_lines,
       count(*) - count(freight_value) AS unknown_lines
FROM sales
GROUP BY state
