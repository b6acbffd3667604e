-- What follows the first comma of each title.
SELECT DISTINCT entity_id, trim(substr(entity_name, strpos(entity_name, ',') + 1), ' ') AS qualifier
FROM build_entities
WHERE contains(entity_name, ',') AND qualifier <> ''
