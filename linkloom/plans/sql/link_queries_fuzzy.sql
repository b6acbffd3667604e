-- The answer to each query under the exact and inexact candidate rules.
WITH scored AS (
    SELECT mention_id, entity_id, sum(weight::DECIMAL(9, 3)) AS score FROM fuzzy_factors GROUP BY ALL
)
SELECT query_id, coalesce(external_id, 'NIL') AS answer
FROM eval_query
LEFT JOIN (FROM query_mentions JOIN scored USING (mention_id)) USING (query_id)
LEFT JOIN external_ids USING (entity_id)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, entity_id) = 1
