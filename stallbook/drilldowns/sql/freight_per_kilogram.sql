-- uses: sales
SELECT category,
       (((2000 * cents + grams)
         // nullif(2 * grams, 0))::BIGINT * 0.01)::DECIMAL(20, 2) AS freight_per_kg
FROM (SELECT category, sum(freight_cents) AS cents, sum(product_weight_g) AS grams
      FROM sales
      WHERE freight_value IS NOT NULL AND product_weight_g IS NOT NULL
      GROUP BY category)
