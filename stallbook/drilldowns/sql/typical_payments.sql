-- uses: staged_payments
SELECT payment_type,
       (((2 * cents + sign(cents) * priced)
         // nullif(2 * priced, 0))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_value,
       (((2 * parts + sign(parts) * parted)
         // nullif(2 * parted, 0))::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_installments
FROM (SELECT payment_type,
             (100 * sum(payment_value))::HUGEINT AS cents, count(payment_value) AS priced,
             100 * sum(payment_installments) AS parts, count(payment_installments) AS parted
      FROM (SELECT DISTINCT * FROM staged_payments)
      GROUP BY payment_type)
