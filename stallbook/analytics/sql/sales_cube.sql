-- uses: sales
SELECT grouping(month, state, category)::INT AS level, month, state, category, count(*) AS lines,
       count(DISTINCT order_id) AS orders, sum(price)::DECIMAL(20, 2) AS revenue,
       sum(freight_value)::DECIMAL(20, 2) AS freight
FROM (SELECT *, date_trunc('month', purchase_date)::DATE AS month FROM sales)
GROUP BY CUBE (month, state, category)
HAVING count(*) > 0
