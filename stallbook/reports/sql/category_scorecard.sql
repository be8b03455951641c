-- uses: sales
WITH totals AS (
    SELECT category, count(*) AS lines, sum(price) AS revenue,
           (100 * sum(price))::HUGEINT AS prices, (100 * sum(freight_value))::HUGEINT AS charges,
           prices + charges AS paid,
           sum(product_weight_g) AS grams, count(product_weight_g) AS weighed
    FROM sales
    GROUP BY category
)
SELECT category, lines, revenue::DECIMAL(20, 2) AS revenue,
       CASE WHEN grams < 1999.5 * weighed THEN 'light'
            WHEN grams < 10000.5 * weighed THEN 'medium'
            ELSE 'heavy' END AS band,
       (((20000 * charges + paid)
         // nullif(2 * paid, 0))::BIGINT * 0.01)::DECIMAL(5, 2) AS freight_pct,
       (((2 * prices + lines)
         // nullif(2 * lines, 0))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_price
FROM totals
WHERE lines > 10
ORDER BY revenue DESC, category
