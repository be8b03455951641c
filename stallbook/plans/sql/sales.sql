-- uses: fact_sales, dim_customer, dim_product, dim_seller, dim_geo
-- Amounts also come in cents, as DuckDB divides decimals inexactly. Other statements round a
-- quotient half up with integers alone: (2 * dividend + divisor) // (2 * divisor).
SELECT f.*, customer_unique_id, product_category_name AS category, product_weight_g,
       buyer.zip_code_prefix AS customer_zip, buyer.state, buyer.lat, buyer.lng,
       seller.state AS seller_state, seller.lat AS seller_lat, seller.lng AS seller_lng,
       (price * 100)::HUGEINT AS price_cents, (freight_value * 100)::HUGEINT AS freight_cents
FROM fact_sales f
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
JOIN dim_seller USING (seller_id)
JOIN dim_geo buyer ON buyer.zip_code_prefix = customer_zip_code_prefix
JOIN dim_geo seller ON seller.zip_code_prefix = seller_zip_code_prefix
