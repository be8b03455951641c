-- uses: staged_payments
SELECT payment_type, sum(payment_value)::DECIMAL(20, 2) AS paid
FROM (SELECT DISTINCT * FROM staged_payments)
GROUP BY ALL
