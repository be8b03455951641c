-- uses: sales
WITH totals AS (
    SELECT state, count(*) AS lines, sum(price_cents) AS prices,
           count(freight_cents) AS charged, sum(freight_cents) AS charges,
           charges * lines + prices * charged AS paid
    FROM sales
    GROUP BY state
)
SELECT state, lines,
       (((2 * prices + lines)
         // nullif(2 * lines, 0))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_price,
       (((2 * charges + charged)
         // nullif(2 * charged, 0))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_freight,
       (((20000 * charges * lines + paid)
         // nullif(2 * paid, 0))::BIGINT * 0.01)::DECIMAL(5, 2) AS freight_pct
FROM totals
