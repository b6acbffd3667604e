-- What the key says about each of its queries.
SELECT
    query_id,
    list(if(starts_with(answer, 'NIL'), 'NIL', answer)) AS accepted,
    bool_or(contains(answer, 'NIL')) AS is_nil,
    first(answer ORDER BY line_no, answer_no) AS canonical
FROM read_answer_key
GROUP BY query_id
