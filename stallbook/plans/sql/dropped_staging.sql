-- uses: staging_account
SELECT feed AS table_name, staged AS rows_before, false AS kept FROM staging_account
UNION ALL
SELECT 'quarantine', sum(records - staged)::BIGINT, true FROM staging_account
