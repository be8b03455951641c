-- uses: staged_orders, screened_orders
WITH changes AS (
    SELECT s.* EXCLUDE (record_id, reason)
    FROM screened_orders s JOIN csv_records r ON r.record_id = s.record_id
    WHERE reason IS NULL OR reason = 'repeated_key'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY received_at DESC, s.record_id DESC) = 1
), different AS (
    FROM changes EXCEPT FROM staged_orders
)
SELECT *, if(order_id IN (SELECT order_id FROM staged_orders), 'updated', 'inserted') AS action
FROM different
UNION ALL
SELECT *, 'unchanged' FROM staged_orders ANTI JOIN different USING (order_id)
