-- uses: sales
SELECT (price - price % 50)::BIGINT AS price_from, count(*) AS lines,
       sum(price)::DECIMAL(20, 2) AS revenue
FROM sales
GROUP BY price_from
