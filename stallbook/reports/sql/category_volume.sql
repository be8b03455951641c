-- uses: sales
SELECT category, count(*) AS lines,
       if(lines BETWEEN 1000 AND 5000, 'normal', if(lines < 1000, 'low', 'high')) AS volume
FROM sales
GROUP BY category
