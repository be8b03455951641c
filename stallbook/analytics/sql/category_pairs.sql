-- uses: sales
WITH members AS (
    SELECT order_id, category, count(*) OVER (PARTITION BY category) AS baskets
    FROM (SELECT DISTINCT order_id, category FROM sales WHERE category IS NOT NULL)
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY a.category, b.category, a.baskets, b.baskets
