-- uses: typed_order_items
WITH checked AS (
    SELECT *,
           CASE WHEN unparsable THEN 'unparsable'
                WHEN length(order_id) > 50
                     OR length(product_id) > 50
                     OR length(seller_id) > 50 THEN 'too_long'
                WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key' END AS fault
    FROM typed_order_items
)
SELECT * EXCLUDE (unparsable, fault),
       coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'repeated_key' END) AS reason
FROM checked
WINDOW rivals AS (
    PARTITION BY order_id, order_item_id, fault
    ORDER BY product_id, seller_id, shipping_limit_date, price, freight_value, record_id)
