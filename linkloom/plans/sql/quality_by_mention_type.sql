-- The quality of the answers per type of mention.
WITH typed AS (
    SELECT query_id, min(mention_type) AS only_type
    FROM query_mentions
    JOIN mention_types USING (mention_id)
    GROUP BY query_id
    HAVING count(DISTINCT mention_type) = 1 AND only_type IN ('PERSON', 'LOCATION', 'ORGANIZATION')
), judged AS (
    SELECT
        coalesce(only_type, 'OTHER') AS own_type,
        answer <> 'NIL' AS is_linked,
        list_contains(accepted, answer) AS correct,
        list_distinct(accepted) <> ['NIL'] AS in_kb
    FROM link_queries
    JOIN judged_queries USING (query_id)
    LEFT JOIN typed USING (query_id)
)
SELECT
    coalesce(own_type, 'ALL') AS mention_type,
    count(*) AS n,
    avg(correct::INT) AS accuracy,
    count(*) FILTER (is_linked) AS n_linked,
    count(*) FILTER (is_linked AND correct) AS n_hit,
    count(*) FILTER (in_kb) AS n_in_kb,
    n_hit / nullif(n_linked, 0) AS link_precision,
    n_hit / nullif(n_in_kb, 0) AS link_recall,
    2 * n_hit / nullif(n_linked + n_in_kb, 0) AS f1
FROM judged
GROUP BY ROLLUP (own_type)
