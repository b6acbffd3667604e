-- The links by name.
SELECT DISTINCT mention_id, entity_id FROM mention_rows JOIN build_entities ON entity_name = mention_text
