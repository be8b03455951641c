-- uses: recovered_lines
FROM (SELECT *, 'built' AS origin FROM fact_sales
      UNION ALL SELECT * EXCLUDE (customer_unique_id, state, category), 'loaded' FROM added_sales
      UNION ALL SELECT * EXCLUDE (reason), 'replayed' FROM recovered_lines)
WHERE purchase_date BETWEEN TIMESTAMP '2023-10-15 00:00:00' AND TIMESTAMP '2024-01-14 23:59:59'
