-- The trimmed entities, and NIL.
SELECT trim(eid1, ' ') AS entity_id, trim(word2, ' ') AS entity_name
FROM entity
WHERE eid1 IS NOT NULL AND word2 IS NOT NULL
UNION ALL
SELECT 'NIL0000', 'NIL0000'
