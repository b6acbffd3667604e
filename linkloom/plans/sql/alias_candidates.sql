-- The links by anchor text and by redirect title.
SELECT * FROM (
    SELECT mention_id, entity_id, 'wiki_link' AS rule_name
    FROM mention_rows
    JOIN anchor_frequencies ON anchor = mention_text
    UNION
    SELECT mention_id, entity_id, 'wiki_redirect'
    FROM mention_rows
    JOIN trimmed_features ON feature_name = 'wikiredirect' AND feature_value = mention_text
)
WHERE entity_id IN (SELECT entity_id FROM build_entities)
