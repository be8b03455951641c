-- uses: sales
SELECT category, min(price) AS min_price, max(price) AS max_price,
       min(product_weight_g) AS min_weight_g, max(product_weight_g) AS max_weight_g,
       min(purchase_date) AS min_purchase, max(purchase_date) AS max_purchase
FROM sales
GROUP BY category
