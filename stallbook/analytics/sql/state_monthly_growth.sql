-- uses: sales
WITH dated AS (
    SELECT *, date_trunc('month', purchase_date)::DATE AS month
    FROM sales
    WHERE purchase_date IS NOT NULL
), calendar AS (
    SELECT state,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH)
                   FROM dated))::DATE AS month
    FROM (SELECT DISTINCT state FROM dated)
), months AS (
    SELECT state, month, count(price) AS lines, coalesce(sum(price), 0) AS revenue,
           coalesce(sum(price_cents), 0) AS cents
    FROM calendar LEFT JOIN dated USING (state, month)
    GROUP BY state, month
), compared AS (
    SELECT *, sum(revenue) OVER w AS running_revenue,
           lag(cents) OVER w AS last_month, lag(cents, 12) OVER w AS last_year
    FROM months
    WINDOW w AS (PARTITION BY state ORDER BY month)
)
SELECT state, month, lines, revenue::DECIMAL(20, 2) AS revenue,
       running_revenue::DECIMAL(20, 2) AS running_revenue,
       (((20000 * (cents - last_month) + sign(cents - last_month) * last_month)
         // nullif(2 * last_month, 0))::BIGINT * 0.01)::DECIMAL(24, 2) AS month_growth_pct,
       (((20000 * (cents - last_year) + sign(cents - last_year) * last_year)
         // nullif(2 * last_year, 0))::BIGINT * 0.01)::DECIMAL(24, 2) AS year_growth_pct
FROM compared
