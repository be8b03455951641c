-- uses: grown_sales
WITH csv_records AS (FROM csv_followup),
zips AS (SELECT zip_code_prefix FROM grown_geo UNION SELECT zip_code_prefix FROM ${delivered_geo}),
-- Each id with the first delivery after which it is stored.
known(kind, id, since) AS (
    SELECT kind, id, min(since)
    FROM (SELECT 'customer' AS kind, customer_id AS id, 1 AS since FROM grown_customers
          UNION ALL SELECT 'product', product_id, 1 FROM grown_products
          UNION ALL SELECT 'seller', seller_id, 1 FROM grown_sellers
          UNION ALL SELECT 'product', product_id, 2 FROM ${delivered_valid_products}
          UNION ALL SELECT 'seller', seller_id, 2 FROM ${delivered_sellers}
                    WHERE seller_zip_code_prefix IN (FROM zips)
          UNION ALL SELECT 'customer', customer_id, 2 FROM ${delivered_customers}
                    WHERE customer_zip_code_prefix IN (FROM zips) AND customer_unique_id IS NOT NULL)
    GROUP BY kind, id
), sent_orders AS (
    SELECT *, 0 AS delivery FROM staged_orders
    UNION ALL SELECT *, 1 FROM delivered_orders
    UNION ALL SELECT *, 2 FROM ${delivered_orders}
), sent_lines AS (
    SELECT *, 1 AS delivery FROM delivered_order_items
    UNION ALL SELECT *, 2 FROM ${delivered_order_items}
), trials AS (
    SELECT l.*, false AS replayed, l.delivery AS moment, customer_id, order_purchase_timestamp
    FROM sent_lines l LEFT JOIN sent_orders USING (order_id, delivery)
    UNION ALL
    SELECT l.*, true, 2, customer_id, order_purchase_timestamp
    FROM sent_lines l
    LEFT JOIN (FROM sent_orders QUALIFY delivery = min(delivery) OVER (PARTITION BY order_id))
        USING (order_id)
), judged AS (
    SELECT t.*,
           CASE WHEN NOT EXISTS (FROM sent_orders o WHERE o.order_id = t.order_id
                                 AND (replayed OR o.delivery = t.delivery)) THEN 'no_order'
                WHEN coalesce(c.since, 3) > moment THEN 'no_customer'
                WHEN coalesce(p.since, 3) > moment THEN 'no_product'
                WHEN coalesce(s.since, 3) > moment THEN 'no_seller'
                WHEN (price >= 0 AND coalesce(freight_value, 0) >= 0) IS NOT TRUE THEN 'bad_amount'
           END AS reason
    FROM trials t
    LEFT JOIN known c ON c.kind = 'customer' AND c.id = customer_id
    LEFT JOIN known p ON p.kind = 'product' AND p.id = product_id
    LEFT JOIN known s ON s.kind = 'seller' AND s.id = seller_id
)
SELECT order_id, order_item_id, if(now.reason IS NULL, now.customer_id, NULL) AS customer_id,
       now.product_id, now.seller_id, now.price, now.freight_value,
       if(now.reason IS NULL, now.order_purchase_timestamp, NULL) AS purchase_date,
       delivery, at_first.reason AS first_reason, now.reason
FROM (FROM judged WHERE replayed) now
JOIN (FROM judged WHERE NOT replayed) at_first USING (order_id, order_item_id, delivery)
ANTI JOIN fact_sales USING (order_id, order_item_id)
ANTI JOIN (FROM judged WHERE NOT replayed AND reason IS NULL) USING (order_id, order_item_id)
QUALIFY delivery = max(delivery) OVER (PARTITION BY order_id, order_item_id)
