WITH split AS (
    SELECT record_id, feed,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(regexp_replace(record_text, '\r$', '') || ',',
                                        '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_records
    WHERE record_no <> 1
), widths(feed, width) AS (
    VALUES ('customers', 5), ('geolocation', 5), ('order_items', 7), ('payments', 5),
           ('reviews', 7), ('orders', 8), ('products', 9), ('sellers', 4), ('translation', 2)
)
SELECT record_id, feed, len(fields) IS DISTINCT FROM width AS ragged,
       CASE WHEN len(fields) = width THEN fields END AS fields
FROM split LEFT JOIN widths USING (feed)
