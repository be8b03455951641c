-- uses: record_values
SELECT record_id,
       texts[1] AS order_id,
       texts[2] AS customer_id,
       texts[3] AS order_status,
       times[4] AS order_purchase_timestamp,
       times[5] AS order_approved_at,
       times[6] AS order_delivered_carrier_date,
       times[7] AS order_delivered_customer_date,
       times[8] AS order_estimated_delivery_date,
       (order_purchase_timestamp IS NULL AND has_time[4])
           OR (order_approved_at IS NULL AND has_time[5])
           OR (order_delivered_carrier_date IS NULL AND has_time[6])
           OR (order_delivered_customer_date IS NULL AND has_time[7])
           OR (order_estimated_delivery_date IS NULL AND has_time[8]) AS unparsable
FROM record_values
WHERE feed = 'orders'
