-- B-cubed figures of the NIL clusters, as the means of each query's own precision and recall.
WITH placed AS (
    SELECT DISTINCT query_id, cluster_id FROM query_mentions JOIN nil_mention_clusters USING (mention_id)
), items AS (
    SELECT
        query_id,
        canonical,
        cluster_id,
        coalesce('cluster ' || cluster_id, 'alone ' || query_id) AS found,
        1 / count(*) OVER (PARTITION BY query_id) AS share
    FROM judged_queries
    LEFT JOIN placed USING (query_id)
    WHERE regexp_full_match(canonical, 'NIL[0-9]+')
), shares AS (
    SELECT
        *,
        sum(share) OVER (PARTITION BY found, canonical) / sum(share) OVER (PARTITION BY found) AS own_precision,
        sum(share) OVER (PARTITION BY found, canonical) / sum(share) OVER (PARTITION BY canonical) AS own_recall
    FROM items
)
SELECT
    count(DISTINCT query_id) AS n_queries,
    count(*) - count(cluster_id) AS n_unclustered,
    count(DISTINCT cluster_id) AS n_clusters,
    count(DISTINCT canonical) AS n_true_clusters,
    sum(share * own_precision) / sum(share) AS b3_precision,
    sum(share * own_recall) / sum(share) AS b3_recall,
    2 * b3_precision * b3_recall / (b3_precision + b3_recall) AS b3_f1
FROM shares
