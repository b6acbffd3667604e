-- Each query with its best link, if any, and its answer.
SELECT query_id, entity_id, score, probability, external_id, coalesce(external_id, 'NIL') AS answer
FROM eval_query
LEFT JOIN query_results USING (query_id)
LEFT JOIN external_ids USING (entity_id)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, entity_id) = 1
