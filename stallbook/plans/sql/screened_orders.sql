-- uses: typed_orders
WITH checked AS (
    SELECT *,
           CASE WHEN unparsable THEN 'unparsable'
                WHEN length(order_id) > 50
                     OR length(customer_id) > 50
                     OR length(order_status) > 20 THEN 'too_long'
                WHEN order_id IS NULL THEN 'null_key' END AS fault
    FROM typed_orders
)
SELECT * EXCLUDE (unparsable, fault),
       coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'repeated_key' END) AS reason
FROM checked
WINDOW rivals AS (
    PARTITION BY order_id, fault
    ORDER BY customer_id, order_status, order_purchase_timestamp, order_approved_at,
             order_delivered_carrier_date, order_delivered_customer_date,
             order_estimated_delivery_date, record_id)
