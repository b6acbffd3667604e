-- The mention rows, numbered in order.
SELECT
    row_number() OVER (ORDER BY doc_id, sentence_id, mention_id, mention_text NULLS FIRST) AS serial_id,
    mention_id, doc_id, sentence_id, mention_text
FROM mention_rows
