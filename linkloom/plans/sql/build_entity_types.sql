-- Each entity row with each of its fine and coarse types.
SELECT trim(e.eid1, ' ') AS entity_id, fine.featurevalue2 AS raw_type, coarse.featurevalue2 AS coarse_type
FROM entity e
LEFT JOIN entity_feature fine ON fine.eid1 = e.eid1 AND fine.feature_name = 'type'
LEFT JOIN entity_feature coarse ON coarse.eid1 = e.eid1 AND coarse.feature_name = 'type_formatted'
WHERE e.eid1 IS NOT NULL AND e.word2 IS NOT NULL
