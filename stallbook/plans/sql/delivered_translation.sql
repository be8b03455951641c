-- uses: screened_translation
SELECT * EXCLUDE (record_id, reason) FROM screened_translation WHERE reason IS NULL
