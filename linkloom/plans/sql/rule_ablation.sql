-- The answers without each candidate rule in turn.
WITH variants AS (
    SELECT unnest([
        'none', 'everything_nil', 'exact_str_match', 'wiki_link', 'wiki_redirect', 'top_bing_result', 'bing_result'
    ]) AS dropped_rule
), trials AS (
    SELECT query_id, dropped_rule FROM eval_query, variants
), scored AS (
    SELECT dropped_rule, query_id, mention_id, entity_id, sum(weight::DECIMAL(9, 3)) AS score
    FROM trials
    JOIN query_mentions USING (query_id)
    JOIN candidate_factors USING (mention_id)
    WHERE rule_name <> dropped_rule
    GROUP BY ALL
), answered AS (
    SELECT dropped_rule, query_id, coalesce(external_id, 'NIL') AS given
    FROM trials
    LEFT JOIN scored USING (dropped_rule, query_id)
    LEFT JOIN external_ids USING (entity_id)
    QUALIFY row_number() OVER (PARTITION BY dropped_rule, query_id ORDER BY score DESC, entity_id) = 1
)
SELECT
    dropped_rule,
    count(*) FILTER (given <> answer) AS n_changed,
    count(accepted) AS n_judged,
    count(*) FILTER (list_contains(accepted, given)) AS n_correct,
    n_correct / nullif(n_judged, 0) AS accuracy
FROM variants
LEFT JOIN answered USING (dropped_rule)
LEFT JOIN link_queries USING (query_id)
LEFT JOIN judged_queries USING (query_id)
GROUP BY dropped_rule
