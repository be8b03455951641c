SELECT date_trunc('hour', order_purchase_timestamp) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT order_id) AS orders
FROM raw_orders
WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY window_start
