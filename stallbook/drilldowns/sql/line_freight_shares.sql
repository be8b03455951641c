-- uses: sales
SELECT order_id, order_item_id, price + freight_value AS paid,
       (((20000 * freight_cents + cents)
         // nullif(2 * cents, 0))::BIGINT * 0.01)::DECIMAL(5, 2) AS freight_pct
FROM (SELECT *, price_cents + freight_cents AS cents FROM sales)
