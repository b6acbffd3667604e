-- The texts and entities that share two thirds of their words, from all pairs that share any.
WITH members AS (
    SELECT text, len(list_distinct(words_lc)) AS size, unnest(list_distinct(words_lc)) AS word FROM text_forms
), pairs AS (
    SELECT t.text AS mention_text, n.text AS entity_name, count(*) AS shared, t.size + n.size - count(*) AS either
    FROM members t
    JOIN members n USING (word)
    WHERE t.text IN (SELECT mention_text FROM mention_rows) AND n.text IN (SELECT entity_name FROM build_entities)
    GROUP BY t.text, n.text, t.size, n.size
)
SELECT mention_text, entity_id, max(shared / either) AS similarity
FROM pairs
JOIN build_entities USING (entity_name)
WHERE 3 * shared >= 2 * either AND entity_id <> 'NIL0000'
GROUP BY ALL
