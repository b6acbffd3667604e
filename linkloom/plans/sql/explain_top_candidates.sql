-- The three best entities of each query, with their names and rules.
WITH kept AS (
    FROM query_results QUALIFY row_number() OVER (PARTITION BY query_id, entity_id ORDER BY score DESC, mention_id) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, entity_id)::INT AS rank_no FROM kept
)
SELECT
    query_id,
    rank_no,
    entity_id,
    min(entity_name) AS entity_name,
    score,
    string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) AS rule_names
FROM ranked
JOIN build_entities USING (entity_id)
JOIN candidate_factors USING (mention_id, entity_id)
WHERE rank_no <= 3
GROUP BY ALL
