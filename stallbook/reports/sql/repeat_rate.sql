-- uses: sales
SELECT count(*) AS customers, sum(came_back::INT)::BIGINT AS repeat_customers,
       (((20000 * repeat_customers + customers)
         // nullif(2 * customers, 0))::BIGINT * 0.01)::DECIMAL(5, 2) AS repeat_pct
FROM (SELECT min(order_id) <> max(order_id) AS came_back FROM sales GROUP BY customer_unique_id)
