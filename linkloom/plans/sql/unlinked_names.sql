-- The texts of the mentions that end up as NIL.
SELECT
    mention_text,
    count(DISTINCT mention_id) AS n_mentions,
    count(DISTINCT mention_id) FILTER (entity_id = 'NIL0000') AS n_unlinked,
    count(DISTINCT mention_id) FILTER (n_candidates = 0) AS n_without_candidate,
    count(DISTINCT doc_id) FILTER (entity_id = 'NIL0000') AS n_docs
FROM annotated_rows
WHERE mention_text IS NOT NULL
GROUP BY mention_text
HAVING n_unlinked > 0
