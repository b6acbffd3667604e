-- The wrong answers, and the stage that lost each.
WITH true_scores AS (
    SELECT query_id, list(score) AS scores
    FROM label_links
    JOIN query_results USING (query_id, mention_id, entity_id)
    WHERE is_correct
    GROUP BY query_id
)
SELECT query_id, answer, CASE
    WHEN query_id NOT IN (SELECT query_id FROM query_results) THEN 'no_mention'
    WHEN list_contains(accepted, 'NIL') THEN 'false_link'
    WHEN scores IS NULL THEN 'no_candidate'
    WHEN entity_id = 'NIL0000' THEN 'lost_to_nil'
    WHEN external_id IS NULL THEN 'unmapped_winner'
    WHEN list_contains(scores, score) THEN 'lost_tie'
    ELSE 'outranked'
END AS cause
FROM query_winners
JOIN judged_queries USING (query_id)
LEFT JOIN true_scores USING (query_id)
WHERE NOT list_contains(accepted, answer)
