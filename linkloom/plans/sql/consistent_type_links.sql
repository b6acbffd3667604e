-- The links whose two ends share a coarse type.
SELECT DISTINCT mention_id, entity_id
FROM union_candidates
JOIN mention_types USING (mention_id)
JOIN build_entity_types USING (entity_id)
WHERE mention_type = coarse_type
