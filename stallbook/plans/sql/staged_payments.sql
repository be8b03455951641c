SELECT *
FROM raw_payments
WHERE (length(order_id) > 50
       OR length(payment_type) > 50) IS NOT TRUE
