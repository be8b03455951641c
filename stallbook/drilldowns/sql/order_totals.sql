-- uses: sales
SELECT order_id, state, count(*) AS lines, sum(price)::DECIMAL(20, 2) AS revenue,
       sum(freight_value)::DECIMAL(20, 2) AS freight
FROM sales
GROUP BY ALL
