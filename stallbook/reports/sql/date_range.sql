-- uses: fact_sales
SELECT max(purchase_date) AS last_purchase, min(purchase_date) AS first_purchase FROM fact_sales
