-- The number of candidates of each mention, under each of its types.
SELECT coalesce(t.mention_type, 'UNTYPED') AS mention_type, n_candidates
FROM link_all_mentions
LEFT JOIN mention_types t USING (mention_id)
