-- The answer to each query under the rule set that needs no search results.
WITH totals AS (
    SELECT mention_id, entity_id, sum(a) AS prior, sum(p) AS support, sum(n) AS penalty
    FROM (FROM candidate_factors UNION ALL BY NAME FROM refinement_factors)
    JOIN (
        VALUES ('everything_nil', 1.5, 0, 0), ('exact_str_match', 2, 0, 0), ('wiki_link', 1, 0, 0),
            ('wiki_redirect', 2, 0, 0), ('believe_first_round', 0, 2, 0), ('consistent_types', 0, 4, 0),
            ('context', 0, 2, 0), ('no_film', 0, 0, 10)
    ) enabled(rule_name, a, p, n) USING (rule_name)
    GROUP BY ALL
    HAVING prior > 0
), scored AS (
    SELECT *, round(ln((1 + exp(prior - penalty)) / (1 + exp(prior - support))), 9) AS score FROM totals
)
SELECT query_id, entity_id, coalesce(external_id, 'NIL') AS answer
FROM eval_query
LEFT JOIN (FROM query_mentions JOIN scored USING (mention_id)) USING (query_id)
LEFT JOIN external_ids USING (entity_id)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, entity_id) = 1
