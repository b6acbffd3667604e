-- The links of the judged queries, with their labels.
SELECT
    query_id,
    mention_id,
    entity_id,
    coalesce(list_contains(accepted, if(entity_id = 'NIL0000', 'NIL', external_id)), false) AS is_correct
FROM query_results
JOIN judged_queries USING (query_id)
LEFT JOIN external_ids USING (entity_id)
