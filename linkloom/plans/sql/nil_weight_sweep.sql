-- The answers under ten weights of the NIL rule.
WITH steps AS (
    SELECT range::INT AS step_no FROM range(10)
), answered AS (
    SELECT step_no, query_id, coalesce(external_id, 'NIL') AS answer
    FROM (SELECT query_id, step_no FROM eval_query, steps)
    LEFT JOIN query_results USING (query_id)
    LEFT JOIN external_ids USING (entity_id)
    QUALIFY row_number() OVER (
        PARTITION BY step_no, query_id ORDER BY score + if(entity_id = 'NIL0000', step_no - 2, 0) DESC, entity_id
    ) = 1
)
SELECT
    step_no,
    step_no + 0.8::DOUBLE AS nil_weight,
    count(*) FILTER (answer = 'NIL') AS n_nil,
    count(accepted) AS n_judged,
    count(*) FILTER (list_contains(accepted, answer)) AS n_correct,
    n_correct / nullif(n_judged, 0) AS accuracy
FROM steps
LEFT JOIN answered USING (step_no)
LEFT JOIN judged_queries USING (query_id)
GROUP BY step_no
