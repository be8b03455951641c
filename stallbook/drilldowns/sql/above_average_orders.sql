-- uses: order_totals
SELECT state, order_id, revenue,
       (((2 * cents + orders)
         // nullif(2 * orders, 0))::BIGINT * 0.01)::DECIMAL(20, 2) AS state_mean
FROM (SELECT *, (100 * sum(revenue) OVER (PARTITION BY state))::HUGEINT AS cents,
             count(*) OVER (PARTITION BY state) AS orders
      FROM order_totals)
WHERE revenue > state_mean
