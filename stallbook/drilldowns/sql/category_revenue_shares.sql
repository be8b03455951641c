-- uses: sales
SELECT category, revenue::DECIMAL(20, 2) AS revenue,
       (((20000 * cents + total)
         // nullif(2 * total, 0))::BIGINT * 0.01)::DECIMAL(5, 2) AS revenue_pct
FROM (SELECT category, sum(price) AS revenue, sum(price_cents) AS cents,
             sum(sum(price_cents)) OVER () AS total
      FROM sales
      GROUP BY category)
