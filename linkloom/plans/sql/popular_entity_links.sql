-- The links to a most popular entity that have a less popular rival.
WITH rated AS (
    SELECT mention_id, entity_id, featurevalue2 = '80' AS is_top
    FROM union_candidates
    JOIN entity_feature ON feature_name = 'popularity' AND trim(eid1, ' ') = entity_id
)
SELECT DISTINCT mention_id, entity_id
FROM rated own
WHERE is_top AND EXISTS (
    SELECT 1 FROM rated rival
    WHERE rival.mention_id = own.mention_id AND rival.entity_id <> own.entity_id AND NOT rival.is_top
)
