-- uses: category_scorecard, logistics_diagnosis
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY level ORDER BY lines)
               + (count(*) OVER (PARTITION BY level, lines) - 1) / 2 AS lines_rank,
           rank() OVER (PARTITION BY level ORDER BY freight_pct)
               + (count(*) OVER (PARTITION BY level, freight_pct) - 1) / 2 AS share_rank
    FROM (SELECT 'category' AS level, lines, freight_pct FROM category_scorecard
          UNION ALL
          SELECT 'state', lines, freight_pct FROM logistics_diagnosis)
    WHERE freight_pct IS NOT NULL
)
SELECT level, count(lines) AS points, nullif(corr(lines, freight_pct), 'NaN') AS pearson,
       nullif(corr(lines_rank, share_rank), 'NaN') AS spearman
FROM (VALUES ('category'), ('state')) AS levels(level) LEFT JOIN ranked USING (level)
GROUP BY level
