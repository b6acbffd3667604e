-- The two highest probabilities of each query.
WITH ranked AS (
    SELECT
        query_id,
        max(probability) AS chance,
        rank() OVER best_first AS place,
        row_number() OVER best_first AS position
    FROM query_results
    GROUP BY query_id, entity_id
    WINDOW best_first AS (PARTITION BY query_id ORDER BY max(score) DESC)
)
SELECT
    query_id,
    max(chance) AS probability,
    max(chance) FILTER (position = 2) AS runner_up_probability,
    count(*) AS n_entities,
    count(*) FILTER (place = 1) AS n_best
FROM ranked
GROUP BY query_id
