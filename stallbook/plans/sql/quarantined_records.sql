-- uses: record_outcomes
SELECT record_id, feed, file_name, record_no, reason, record_text
FROM csv_records JOIN record_outcomes USING (record_id)
WHERE reason IS NOT NULL
