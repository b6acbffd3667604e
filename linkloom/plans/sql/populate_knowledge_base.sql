-- The clusters of unlinked mentions that recur across documents under a name that the knowledge base lacks.
WITH clustered AS (
    SELECT cluster_id, mid, doc_id, mention_text FROM nil_mention_clusters JOIN mention_rows USING (mention_id)
), spelled AS (
    SELECT cluster_id, text, alphanumeric_lc AS form, count(*) OVER (PARTITION BY cluster_id) - 1 AS n_aliases
    FROM clustered
    JOIN text_forms ON text = mention_text AND len(words) > 0
    GROUP BY cluster_id, text, form
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(DISTINCT mid) DESC, text) = 1
), voted AS (
    SELECT cluster_id, trim(featurevalue2, ' ') AS coarse_type
    FROM clustered
    JOIN mention_feature_type ON trim(mid1, ' ') = mid
    WHERE coarse_type IN ('PERSON', 'LOCATION', 'ORGANIZATION')
    GROUP BY cluster_id, coarse_type
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(DISTINCT mid) DESC, coarse_type) = 1
)
SELECT
    'NEW:' || cluster_id AS entity_id,
    text AS entity_name,
    coarse_type,
    n_aliases,
    count(DISTINCT mid) AS n_mids,
    count(DISTINCT doc_id) AS n_docs
FROM clustered
JOIN spelled USING (cluster_id)
LEFT JOIN voted USING (cluster_id)
WHERE form <> '' AND form NOT IN (SELECT alphanumeric_lc FROM alias_dictionary JOIN text_forms f ON f.text = alias_text)
GROUP BY cluster_id, text, coarse_type, n_aliases
HAVING n_docs >= 2
