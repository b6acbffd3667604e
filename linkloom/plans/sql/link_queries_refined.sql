-- The answer to each query under all rules.
WITH scored AS (
    SELECT mention_id, entity_id, round(ln(sum(mass) FILTER (y) / sum(mass) FILTER (NOT y)), 9) AS score
    FROM link_worlds
    GROUP BY ALL
)
SELECT query_id, entity_id, coalesce(external_id, 'NIL') AS answer
FROM eval_query
LEFT JOIN (FROM query_mentions JOIN scored USING (mention_id)) USING (query_id)
LEFT JOIN external_ids USING (entity_id)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, entity_id) = 1
