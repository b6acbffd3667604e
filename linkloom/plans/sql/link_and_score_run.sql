-- The micro and macro accuracy of the linker's own answers.
WITH judged AS (
    SELECT
        coalesce(list_contains(accepted, answer), false) AS correct,
        coalesce(k.is_nil, false) AS is_nil,
        coalesce(k.canonical, '') AS canonical
    FROM link_queries
    LEFT JOIN judged_queries k USING (query_id)
), per_entity AS (
    SELECT avg(correct::INT) AS accuracy, unnest(['ALL', if(canonical ILIKE '%nil%', 'NIL', 'KB')]) AS scope
    FROM judged
    GROUP BY canonical
)
SELECT 'micro' AS average, 'ALL' AS scope, n, (SELECT count(*) FROM judged WHERE correct) / nullif(n, 0) AS accuracy
FROM (SELECT count(DISTINCT line_no) AS n FROM read_answer_key)
UNION ALL SELECT 'micro', if(is_nil, 'NIL', 'KB'), count(*), avg(correct::INT) FROM judged GROUP BY ALL
UNION ALL SELECT 'macro', scope, count(*), avg(accuracy) FROM per_entity WHERE scope <> 'ALL' GROUP BY ALL
UNION ALL SELECT 'macro', 'ALL', count(*), avg(accuracy) FROM per_entity WHERE scope = 'ALL'
