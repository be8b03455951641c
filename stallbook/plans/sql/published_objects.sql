-- uses: warehouse_row_counts, grown_sales, sales
WITH sold AS (
    SELECT moment, state, category, (price * 100)::HUGEINT AS price,
           (freight_value * 100)::HUGEINT AS charge
    FROM (SELECT unnest(['built', 'loaded']) AS moment, * FROM sales
          UNION ALL BY NAME
          SELECT 'loaded' AS moment, * FROM added_sales)
), shares AS (
    SELECT moment, 'state_logistics' AS object_name, state AS label, count(*) AS lines,
           sum(charge) * count(*) AS part, part + sum(price) * count(charge) AS whole
    FROM sold GROUP BY moment, state
    UNION ALL
    SELECT moment, 'category_scorecard', category, count(*), sum(charge), sum(charge) + sum(price)
    FROM sold GROUP BY moment, category HAVING count(*) > 10
)
SELECT moment, object_name, label, lines AS row_count,
       (((20000 * part + whole) // nullif(2 * whole, 0))::BIGINT * 0.01)::DECIMAL(5, 2) freight_pct
FROM shares
UNION ALL SELECT 'built', table_name, NULL, row_count, NULL FROM warehouse_row_counts
UNION ALL SELECT 'loaded', 'dim_geo', NULL, count(*), NULL FROM grown_geo
UNION ALL SELECT 'loaded', 'dim_product', NULL, count(*), NULL FROM grown_products
UNION ALL SELECT 'loaded', 'dim_customer', NULL, count(*), NULL FROM grown_customers
UNION ALL SELECT 'loaded', 'dim_seller', NULL, count(*), NULL FROM grown_sellers
UNION ALL SELECT 'loaded', 'fact_sales', NULL, count(*), NULL FROM grown_sales
UNION ALL
SELECT moment, 'weight_band',
       CASE WHEN product_weight_g < 2000 THEN 'light'
            WHEN product_weight_g <= 10000 THEN 'medium'
            ELSE 'heavy' END AS band,
       count(*), NULL
FROM (SELECT 'built' AS moment, * FROM dim_product UNION ALL SELECT 'loaded', * FROM grown_products)
GROUP BY moment, band
