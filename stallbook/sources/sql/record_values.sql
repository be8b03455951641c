-- uses: record_fields
-- Every field in each spelling that it matches, and whether it holds a value at all.
SELECT record_id, feed,
       [nullif(f, '\N') FOR f IN fields] AS texts,
       [CASE WHEN f = '' THEN 0
             WHEN regexp_full_match(f, '-?[0-9]+') THEN try_cast(f AS INTEGER) END
        FOR f IN fields] AS integers,
       [CASE WHEN f = '' THEN '0' WHEN regexp_full_match(f, '-?[0-9]+([.][0-9]+)?') THEN f END
        FOR f IN fields] AS numbers,
       [CASE WHEN length(f) = 19 AND try_cast(f AS TIMESTAMP)::VARCHAR = f THEN f::TIMESTAMP END
        FOR f IN fields] AS times,
       [f <> '\N' FOR f IN fields] AS has_number,
       [f NOT IN ('\N', '', '0000-00-00 00:00:00') FOR f IN fields] AS has_time
FROM record_fields
WHERE NOT ragged
