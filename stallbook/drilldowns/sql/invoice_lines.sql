-- uses: fact_sales
SELECT order_id AS invoice, order_item_id AS line_no, purchase_date::DATE AS invoice_date,
       price AS goods, (price + coalesce(freight_value, 0))::DECIMAL(11, 2) AS billed
FROM fact_sales
