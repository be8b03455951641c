-- uses: sales
WITH per_order AS (
    SELECT order_id, customer_unique_id, purchase_date, count(*) AS lines,
           sum(price)::DECIMAL(20, 2) AS revenue,
           sum(price + coalesce(freight_value, 0))::DECIMAL(20, 2) AS total
    FROM sales
    GROUP BY ALL
)
SELECT *, if(purchase_date IS NULL, NULL, row_number() OVER history)::INT AS order_no,
       (purchase_date::DATE - lag(purchase_date::DATE) OVER history)::INT AS gap_days
FROM per_order
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY purchase_date NULLS LAST, order_id)
