-- The NIL links of one-word persons that have another candidate.
SELECT DISTINCT mention_id, 'NIL0000' AS entity_id
FROM extract_mention_features
WHERE num_words = 1
    AND mention_id IN (SELECT mention_id FROM mention_types WHERE mention_type = 'PERSON')
    AND mention_id IN (SELECT c.mention_id FROM union_candidates c WHERE c.entity_id <> 'NIL0000')
