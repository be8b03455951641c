-- uses: fact_sales
SELECT count(*) AS staged_rows, count(f.order_id) AS loaded_rows
FROM staged_order_items LEFT JOIN fact_sales f USING (order_id, order_item_id)
