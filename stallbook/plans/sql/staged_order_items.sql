SELECT *
FROM raw_order_items
WHERE (length(order_id) > 50
       OR length(product_id) > 50
       OR length(seller_id) > 50) IS NOT TRUE
  AND order_id IS NOT NULL
  AND order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY product_id, seller_id, shipping_limit_date, price, freight_value) = 1
