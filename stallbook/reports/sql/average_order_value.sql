-- uses: sales
SELECT (((2 * sum(cents) + count(*))
         // nullif(2 * count(*), 0))::BIGINT * 0.01)::DECIMAL(20, 2) AS avg_order_value
FROM (SELECT sum(price_cents) AS cents FROM sales GROUP BY order_id)
