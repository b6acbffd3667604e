-- Each submitted answer, judged.
SELECT
    p.*,
    coalesce(list_contains(k.accepted, p.answer), false) AS correct,
    coalesce(k.is_nil, false) AS is_nil,
    coalesce(k.canonical, '') AS canonical
FROM read_predictions p
LEFT JOIN judged_queries k ON k.query_id = p.query_id
