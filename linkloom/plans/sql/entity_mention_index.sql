-- The profile of each linked entity.
WITH top_texts AS (
    SELECT entity_id, mention_text AS top_text
    FROM annotated_rows
    WHERE mention_text IS NOT NULL
    GROUP BY entity_id, mention_text
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY count(DISTINCT mid) DESC, mention_text) = 1
)
SELECT
    entity_id,
    count(DISTINCT mid) AS n_mids,
    count(DISTINCT doc_id) AS n_docs,
    count(DISTINCT mention_text) AS n_texts,
    top_text,
    min(doc_time) AS first_seen,
    max(doc_time) AS last_seen
FROM annotated_rows
LEFT JOIN top_texts USING (entity_id)
WHERE entity_id <> 'NIL0000'
GROUP BY ALL
