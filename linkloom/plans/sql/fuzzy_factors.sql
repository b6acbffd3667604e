-- Each link with each exact or inexact candidate rule that holds for it.
SELECT * FROM candidate_factors
UNION SELECT mention_id, entity_id, 'normalized_name', 2 FROM normalized_name_candidates
UNION
SELECT mention_id, entity_id, 'misspelled_name', 3
FROM mention_rows JOIN misspelled_name_candidates USING (mention_text)
UNION
SELECT mention_id, entity_id, 'token_overlap', 1
FROM mention_rows JOIN token_overlap_candidates USING (mention_text)
UNION
SELECT mention_id, entity_id, 'expanded_abbreviation', 3
FROM mention_rows m
JOIN abbreviation_expansions a ON a.doc_id = m.doc_id AND a.short_text = m.mention_text
JOIN build_entities ON entity_name = a.long_text AND entity_id <> 'NIL0000'
