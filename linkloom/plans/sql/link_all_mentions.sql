-- The best link of each mention.
SELECT *, count(*) FILTER (entity_id <> 'NIL0000') OVER (PARTITION BY mention_id) AS n_candidates
FROM link_marginals
QUALIFY row_number() OVER (PARTITION BY mention_id ORDER BY score DESC, entity_id) = 1
