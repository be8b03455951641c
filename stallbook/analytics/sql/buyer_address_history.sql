-- uses: sales
WITH moves AS (
    SELECT *, customer_zip IS DISTINCT FROM lag(customer_zip) OVER history AS moved
    FROM (SELECT DISTINCT customer_unique_id, order_id, purchase_date, customer_zip, state
          FROM sales
          WHERE purchase_date IS NOT NULL)
    WINDOW history AS (PARTITION BY customer_unique_id ORDER BY purchase_date, order_id)
), numbered AS (
    SELECT *, (count(*) FILTER (moved) OVER history)::INTEGER AS version
    FROM moves
    WINDOW history AS (PARTITION BY customer_unique_id ORDER BY purchase_date, order_id)
)
SELECT customer_unique_id, version, customer_zip AS zip_code_prefix, state,
       min(purchase_date) AS valid_from,
       lead(min(purchase_date)) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to,
       count(*) AS orders
FROM numbered
GROUP BY customer_unique_id, version, customer_zip, state
