-- The answers that refinement changes.
SELECT query_id, plain.answer AS round1_answer, refined.answer AS round2_answer, CASE
    WHEN accepted IS NULL THEN 'unjudged'
    WHEN list_contains(accepted, plain.answer) THEN if(list_contains(accepted, refined.answer), 'both_right', 'broken')
    ELSE if(list_contains(accepted, refined.answer), 'fixed', 'both_wrong')
END AS effect
FROM link_queries plain
JOIN link_queries_refined refined USING (query_id)
LEFT JOIN judged_queries USING (query_id)
WHERE plain.answer <> refined.answer
