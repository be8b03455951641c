-- uses: sales
WITH live AS (
    SELECT state, order_purchase_timestamp::DATE AS bought,
           order_delivered_carrier_date::DATE AS shipped,
           order_delivered_customer_date::DATE AS delivered,
           order_estimated_delivery_date::DATE AS due
    FROM staged_orders JOIN (SELECT DISTINCT order_id, state FROM sales) USING (order_id)
    WHERE bought IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'out_of_stock')
), days AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day FROM live
)
SELECT state, day, count(*) FILTER (bought = day) AS placed_orders,
       count(*) FILTER (is_open) AS open_orders,
       count(*) FILTER (is_open AND (shipped IS NULL OR shipped > day)) AS unshipped_orders,
       count(*) FILTER (is_open AND due <= day) AS overdue_orders
FROM (SELECT *, bought <= day AND (delivered IS NULL OR delivered > day) AS is_open FROM live, days)
GROUP BY state, day
