-- uses: staged_order_items, staged_payments
WITH entries AS (
    SELECT order_id, coalesce(price, 0) + coalesce(freight_value, 0) AS bill, NULL AS payment
    FROM staged_order_items
    UNION ALL
    SELECT order_id, NULL, coalesce(payment_value, 0)
    FROM (SELECT DISTINCT * FROM staged_payments WHERE order_id IS NOT NULL)
)
SELECT order_id, sum(bill)::DECIMAL(20, 2) AS billed, sum(payment)::DECIMAL(20, 2) AS paid,
       count(payment) AS payments,
       CASE WHEN count(bill) = 0 THEN 'no_lines'
            WHEN payments = 0 THEN 'no_payment'
            ELSE ['underpaid', 'settled', 'overpaid'][sign(paid - billed) + 2] END AS status
FROM entries
GROUP BY order_id
