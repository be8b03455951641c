WITH worded AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item, size,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS stretch
    FROM (SELECT *, least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0)
), stretches AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS stretch
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(start, start + size)) AS place
          FROM stretches JOIN windows USING (size, stretch))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
