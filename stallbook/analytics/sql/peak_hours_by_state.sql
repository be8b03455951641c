-- uses: sales
WITH hourly AS (
    SELECT state, isodow(purchase_date)::INT AS weekday, hour(purchase_date)::INT AS hour,
           count(*) AS sold
    FROM sales
    WHERE purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT state, weekday, sum(sold)::BIGINT AS lines,
       first(hour ORDER BY sold DESC, hour) AS peak_hour, max(sold) AS peak_lines,
       (((20000 * peak_lines + lines)
         // nullif(2 * lines, 0))::BIGINT * 0.01)::DECIMAL(5, 2) AS peak_pct
FROM hourly
GROUP BY state, weekday
