-- uses: sales
SELECT order_id, order_item_id, customer_id, product_id, seller_id, price, freight_value,
       purchase_date, customer_unique_id, state, seller_state, category, product_weight_g
FROM sales
