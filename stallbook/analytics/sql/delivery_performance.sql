-- uses: sales, state_logistics
WITH timed AS (
    SELECT state,
           order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS elapsed,
           if(elapsed >= 0, elapsed, NULL) AS days,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM staged_orders JOIN (SELECT DISTINCT order_id, state FROM sales) USING (order_id)
)
SELECT state, count(*) AS orders, count(days) AS delivered_orders,
       (((200 * sum(days) + delivered_orders)
         // nullif(2 * delivered_orders, 0))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_days,
       list(days ORDER BY days)[(9 * delivered_orders + 9) // 10]::INT AS p90_days,
       count(days) FILTER (late) AS late_orders, freight_pct
FROM timed JOIN state_logistics USING (state)
GROUP BY state, freight_pct
