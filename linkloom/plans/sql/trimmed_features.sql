-- The entity features without nulls and padding.
SELECT feature_name, trim(eid1, ' ') AS entity_id, trim(featurevalue2, ' ') AS feature_value
FROM entity_feature
WHERE eid1 IS NOT NULL AND featurevalue2 IS NOT NULL
