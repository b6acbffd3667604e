-- Every two runs, compared on every query of the key.
WITH outcomes AS (
    SELECT r.run_name, k.query_id, coalesce(first(correct ORDER BY line_no), false) AS is_right
    FROM (SELECT DISTINCT run_name FROM judge_predictions) r
    JOIN judged_queries k ON true
    LEFT JOIN judge_predictions j ON j.run_name = r.run_name AND j.query_id = k.query_id
    GROUP BY ALL
)
SELECT
    a.run_name AS run_a,
    b.run_name AS run_b,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    pow(only_a - only_b, 2) / nullif(only_a + only_b, 0) AS chi_square
FROM outcomes a
JOIN outcomes b ON b.query_id = a.query_id AND a.run_name < b.run_name
GROUP BY run_a, run_b
