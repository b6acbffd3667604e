-- How often each rule holds, and how often its links are true.
SELECT
    rule_name,
    count(mention_id) AS n_links,
    coalesce(sum(labels), 0)::BIGINT AS n_labelled,
    coalesce(sum(true_labels), 0)::BIGINT AS n_correct,
    n_correct / nullif(n_labelled, 0) AS link_precision,
    n_correct / (SELECT nullif(count(*), 0) FROM label_links WHERE is_correct) AS link_recall
FROM unnest([
    'everything_nil', 'exact_str_match', 'wiki_link', 'wiki_redirect', 'top_bing_result', 'bing_result',
    'believe_first_round', 'consistent_types', 'entity_popularity', 'dont_trust_single_name', 'context',
    'city_town_ambiguous', 'state_ambiguous',
    'no_social_network_user', 'no_time_event', 'no_family_name', 'no_given_name', 'no_film'
]) rules(rule_name)
LEFT JOIN (FROM candidate_factors UNION ALL BY NAME FROM refinement_factors) USING (rule_name)
LEFT JOIN label_counts USING (mention_id, entity_id)
GROUP BY rule_name
