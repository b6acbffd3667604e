-- Each link with each candidate rule that holds for it.
SELECT DISTINCT mention_id, 'NIL0000' AS entity_id, 'everything_nil' AS rule_name, 2.8::DOUBLE AS weight
FROM mention_rows
UNION ALL SELECT mention_id, entity_id, 'exact_str_match', 2 FROM exact_name_candidates
UNION ALL SELECT mention_id, entity_id, rule_name, 2 FROM alias_candidates
UNION ALL SELECT mention_id, entity_id, 'top_bing_result', 1 FROM search_candidates WHERE is_top
UNION ALL SELECT mention_id, entity_id, 'bing_result', 2 FROM search_candidates
