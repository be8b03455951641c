-- uses: record_outcomes, feed_names
SELECT feed, count(record_id) AS records,
       count(*) FILTER (reason = 'ragged') AS ragged,
       count(*) FILTER (reason = 'unparsable') AS unparsable,
       count(*) FILTER (reason = 'too_long') AS too_long,
       count(*) FILTER (reason = 'null_key') AS null_key,
       count(*) FILTER (reason = 'repeated_key') AS repeated_key,
       count(record_id) FILTER (reason IS NULL) AS staged
FROM feed_names LEFT JOIN (FROM csv_records JOIN record_outcomes USING (record_id)) USING (feed)
GROUP BY feed
