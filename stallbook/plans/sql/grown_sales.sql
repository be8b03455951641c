-- uses: added_sales
FROM fact_sales UNION ALL SELECT * EXCLUDE (customer_unique_id, state, category) FROM added_sales
