-- The labelled links of each candidate source, and the queries whose entity it finds.
WITH proposed AS (
    SELECT query_id, rule_name, list_contains(accepted, external_id) AS is_correct
    FROM fuzzy_factors
    JOIN query_mentions USING (mention_id)
    JOIN judged_queries USING (query_id)
    LEFT JOIN external_ids USING (entity_id)
    WHERE entity_id <> 'NIL0000'
), single_source AS (
    SELECT query_id FROM proposed WHERE is_correct GROUP BY query_id HAVING count(DISTINCT rule_name) = 1
)
SELECT
    rule_name,
    count(query_id) AS n_links,
    count(DISTINCT query_id) FILTER (is_correct) AS n_found,
    count(DISTINCT query_id) FILTER (is_correct AND query_id IN (FROM single_source)) AS n_found_alone,
    n_found / (SELECT nullif(count(DISTINCT query_id), 0) FROM read_answer_key WHERE answer NOT LIKE 'NIL%') AS recall
FROM unnest([
    'exact_str_match', 'wiki_link', 'wiki_redirect', 'top_bing_result', 'bing_result',
    'normalized_name', 'misspelled_name', 'token_overlap', 'expanded_abbreviation'
]) rules(rule_name)
LEFT JOIN proposed USING (rule_name)
GROUP BY rule_name
