-- The micro and macro accuracy of each run.
WITH key_size AS (SELECT count(DISTINCT line_no) AS n FROM read_answer_key)
SELECT run_name, 'micro' AS average, 'ALL' AS scope, n, count(*) FILTER (correct) / nullif(n, 0) AS accuracy
FROM judge_predictions, key_size
GROUP BY run_name, n
UNION ALL
SELECT run_name, 'micro', if(is_nil, 'NIL', 'KB'), count(*), avg(correct::INT) FROM judge_predictions GROUP BY ALL
UNION ALL
SELECT run_name, 'macro', scope, count(*), avg(accuracy)
FROM (SELECT *, unnest(['ALL', if(canonical ILIKE '%nil%', 'NIL', 'KB')]) AS scope FROM entity_accuracy)
GROUP BY ALL
