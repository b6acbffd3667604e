-- The tagger's types of each mention.
SELECT DISTINCT m.mention_id, trim(t.featurevalue2, ' ') AS mention_type
FROM mention_rows m
JOIN mention_feature_type t ON trim(t.mid1, ' ') = m.mid
WHERE t.featurevalue2 IS NOT NULL
