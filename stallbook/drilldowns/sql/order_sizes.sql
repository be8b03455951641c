-- uses: order_totals
SELECT lines, count(*) AS orders FROM order_totals GROUP BY lines
