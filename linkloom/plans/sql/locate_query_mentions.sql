-- The phrases that agree with a query in document and, but for case, in text.
SELECT DISTINCT q.query_id, m.mid, asked.text AS search_text
FROM eval_query q
JOIN mention_rows m ON m.doc_id = trim(q.doc_id, ' ')
JOIN text_forms asked ON asked.text = trim(q.query_text, ' ')
JOIN text_forms written ON written.text = m.mention_text
WHERE asked.text_lc = written.text_lc
