-- uses: fact_sales
SELECT i.order_id, order_item_id, i.product_id, i.seller_id, price, freight_value,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN s.seller_id IS NULL THEN 'no_seller'
            ELSE 'bad_amount' END AS reason
FROM (FROM staged_order_items ANTI JOIN fact_sales USING (order_id, order_item_id)) i
LEFT JOIN staged_orders o ON o.order_id = i.order_id
LEFT JOIN dim_customer c ON c.customer_id = o.customer_id
LEFT JOIN untranslated_products p ON p.product_id = i.product_id
LEFT JOIN dim_seller s ON s.seller_id = i.seller_id
