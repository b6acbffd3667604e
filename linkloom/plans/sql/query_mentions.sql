-- The mentions that belong to each query.
SELECT DISTINCT q.query_id, m.mention_id
FROM eval_query q
JOIN mention_rows m ON m.query_id = q.query_id AND m.doc_id = trim(q.doc_id, ' ')
JOIN text_forms asked ON asked.text = trim(q.query_text, ' ')
JOIN text_forms written ON written.text = m.mention_text
WHERE asked.text_lc = written.text_lc
