-- uses: sales
WITH sellers AS (
    SELECT seller_id, g.state, count(DISTINCT order_id) AS orders, count(order_id) AS lines,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
           count(*) FILTER (product_weight_g BETWEEN 2000 AND 10000) AS medium
    FROM dim_seller
    JOIN dim_geo g ON g.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN sales USING (seller_id)
    GROUP BY seller_id, g.state
), ranked AS (
    SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
           (100 * sum(revenue) OVER (ORDER BY revenue DESC))::HUGEINT AS so_far,
           (100 * sum(revenue) OVER ())::HUGEINT AS total
    FROM sellers
)
SELECT seller_id, state, orders, lines, revenue,
       (((20000 * medium + lines)
         // nullif(2 * lines, 0))::BIGINT * 0.01)::DECIMAL(5, 2) AS medium_pct,
       revenue_rank,
       (((20000 * so_far + total)
         // nullif(2 * total, 0))::BIGINT * 0.01)::DECIMAL(5, 2) AS cumulative_pct
FROM ranked
