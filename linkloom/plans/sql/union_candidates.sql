-- All links.
SELECT DISTINCT mention_id, entity_id FROM candidate_factors
