-- Every unknown text and entity with a trigram similarity of 0.7, from all pairs that share a trigram.
WITH sets AS (
    SELECT text, list_distinct([substr(text_lc, start, 3) FOR start IN range(1, length(text_lc) - 1)]) AS trigrams
    FROM text_forms
), members AS (
    SELECT
        text,
        text IN (SELECT entity_name FROM build_entities) AS is_name,
        len(trigrams) AS size,
        unnest(trigrams) AS item
    FROM sets
), pairs AS (
    SELECT t.text AS mention_text, n.text AS entity_name, count(*) AS shared, t.size + n.size - count(*) AS either
    FROM members t
    JOIN members n USING (item)
    WHERE t.text IN (SELECT mention_text FROM mention_rows) AND NOT t.is_name AND n.is_name
    GROUP BY t.text, n.text, t.size, n.size
)
SELECT mention_text, entity_id, max(shared / either) AS similarity
FROM pairs
JOIN build_entities USING (entity_name)
WHERE 10 * shared >= 7 * either AND entity_id <> 'NIL0000'
GROUP BY ALL
