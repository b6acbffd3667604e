-- With side tables that nobody has edited, the answers are those from the raw tables.
SELECT query_id, unrefined.answer AS round1_answer, refined.answer AS round2_answer
FROM link_queries AS unrefined
JOIN link_queries_refined AS refined USING (query_id)
