-- uses: typed_payments
SELECT * EXCLUDE (unparsable),
       CASE WHEN unparsable THEN 'unparsable'
            WHEN length(order_id) > 50
                 OR length(payment_type) > 50 THEN 'too_long' END AS reason
FROM typed_payments
