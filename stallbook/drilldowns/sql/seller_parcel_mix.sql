-- uses: sales, product_bands
SELECT seller_id, band, count(*) AS lines,
       CASE WHEN grams < 1999.5 THEN 'light' WHEN grams < 10000.5 THEN 'medium' ELSE 'heavy' END
           AS mean_band
FROM (SELECT *, avg(product_weight_g) OVER (PARTITION BY seller_id) AS grams FROM sales)
JOIN product_bands USING (product_id)
GROUP BY seller_id, band, mean_band
