-- uses: record_values
SELECT record_id,
       texts[1] AS product_category_name,
       texts[2] AS product_category_name_english,
       false AS unparsable
FROM record_values
WHERE feed = 'translation'
