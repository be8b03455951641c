-- uses: sales
SELECT category, count(DISTINCT seller_id) AS sellers FROM sales GROUP BY category
