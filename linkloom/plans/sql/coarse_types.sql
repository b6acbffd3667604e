-- The coarse types that fine types map to.
SELECT DISTINCT fine.entity_id, trim(w.coarse_type, ' ') AS coarse_type, curated.entity_id IS NULL AS is_new
FROM trimmed_features fine
JOIN word_list w ON w.list_name = 'type_map' AND trim(w.word1, ' ') = fine.feature_value
LEFT JOIN trimmed_features curated
    ON curated.feature_name = 'type_formatted'
    AND curated.entity_id = fine.entity_id
    AND curated.feature_value = trim(w.coarse_type, ' ')
WHERE fine.feature_name = 'type' AND w.coarse_type IS NOT NULL
