-- uses: order_totals
FROM order_totals ORDER BY revenue DESC, order_id LIMIT 10
