-- uses: sales
WITH dated AS (
    SELECT *, date_trunc('month', min(purchase_date) OVER person)::DATE AS cohort
    FROM sales
    WHERE purchase_date IS NOT NULL
    WINDOW person AS (PARTITION BY customer_unique_id)
), sizes AS (
    SELECT cohort, count(DISTINCT customer_unique_id) AS cohort_people FROM dated GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, purchase_date::DATE)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS people, cohort_people,
       (((20000 * people + cohort_people)
         // nullif(2 * cohort_people, 0))::BIGINT * 0.01)::DECIMAL(5, 2) AS retained_pct,
       sum(price)::DECIMAL(20, 2) AS revenue
FROM dated JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_people
