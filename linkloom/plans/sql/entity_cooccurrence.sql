-- The pairs of entities that two or more documents contain, from all pairs of every document.
WITH contained AS (
    SELECT doc_id, entity_id, count(*) OVER (PARTITION BY entity_id) AS reach
    FROM annotated_rows
    WHERE entity_id <> 'NIL0000'
    GROUP BY doc_id, entity_id
)
SELECT
    a.entity_id AS entity_a,
    b.entity_id AS entity_b,
    count(*) AS n_docs,
    count(*) * (SELECT count(DISTINCT doc_id) FROM contained) / (a.reach * b.reach) AS lift
FROM contained a
JOIN contained b ON b.doc_id = a.doc_id AND a.entity_id < b.entity_id
GROUP BY a.entity_id, b.entity_id, a.reach, b.reach
HAVING count(*) >= 2
