-- uses: sales
SELECT count(*) AS people,
       (((2 * sum(cents) + people)
         // nullif(2 * people, 0))::BIGINT * 0.01)::DECIMAL(20, 2) AS avg_spend,
       max(spend)::DECIMAL(20, 2) AS max_spend
FROM (SELECT sum(price) AS spend, sum(price_cents) AS cents FROM sales GROUP BY customer_unique_id)
