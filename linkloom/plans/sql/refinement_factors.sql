-- Each link with each refinement rule that holds for it.
SELECT *, 'believe_first_round' AS rule_name, 'imply' AS factor_kind, 2::DOUBLE AS weight FROM union_candidates
UNION ALL SELECT *, 'consistent_types', 'imply', 4 FROM consistent_type_links
UNION ALL SELECT *, 'entity_popularity', 'imply', 0.2 FROM popular_entity_links
UNION ALL SELECT *, 'dont_trust_single_name', 'imply', 3 FROM single_name_nil_links
UNION ALL SELECT *, 'context', 'imply', 2 FROM context_links
UNION ALL SELECT *, 'city_town_ambiguous', 'imply', 10 FROM ambiguous_city_nil_links
UNION ALL SELECT *, 'state_ambiguous', 'imply', 2 FROM ambiguous_state_nil_links
UNION ALL SELECT *, 'imply_not', if(rule_name = 'no_family_name', 2, 10) FROM excluded_type_links
