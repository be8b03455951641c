-- uses: candidate_sales
SELECT purchase_date::DATE AS purchase_day, count(*) AS candidate_rows,
       count(*) FILTER (bad_amount) AS bad_amount_rows,
       count(*) FILTER (stored_key) AS stored_key_rows,
       if(bool_or(bad_amount OR stored_key), 0, count(*)) AS appended_rows
FROM candidate_sales
GROUP BY purchase_day
