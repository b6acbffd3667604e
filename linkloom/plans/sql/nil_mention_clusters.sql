-- The NIL mentions that equal names and short forms connect, by passing on the smallest id until none changes.
WITH RECURSIVE worded AS (
    SELECT DISTINCT mention_id, doc_id, words_lc AS words
    FROM annotated_rows
    JOIN text_forms ON text = mention_text
    WHERE entity_id = 'NIL0000'
), joined AS MATERIALIZED (
    SELECT a.mention_id, b.mention_id AS other FROM worded a JOIN worded b ON a.words = b.words AND len(a.words) >= 2
    UNION
    SELECT a.mention_id, b.mention_id
    FROM worded a
    JOIN worded b ON a.doc_id = b.doc_id AND a.words[-1] = b.words[-1]
    WHERE len(a.words) = 1 OR len(b.words) = 1
), labels(mention_id, cluster_id) USING KEY (mention_id) AS (
    SELECT mention_id, mention_id FROM link_all_mentions WHERE entity_id = 'NIL0000'
    UNION ALL
    SELECT j.other, min(changed.cluster_id)
    FROM labels changed
    JOIN joined j ON j.mention_id = changed.mention_id
    JOIN recurring.labels known ON known.mention_id = j.other
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY j.other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
