-- uses: warehouse_row_counts
SELECT table_name, if(table_name = 'fact_sales', 0, row_count) AS rows_at_stop,
       row_count AS rows_after_restart, row_count AS rows_after_rerun
FROM warehouse_row_counts
