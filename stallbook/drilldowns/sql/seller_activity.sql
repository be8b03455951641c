-- uses: fact_sales
SELECT seller_id, seller_zip_code_prefix, seller_city, count(order_id) AS lines,
       max(purchase_date) AS last_sale
FROM dim_seller LEFT JOIN fact_sales USING (seller_id)
GROUP BY ALL
