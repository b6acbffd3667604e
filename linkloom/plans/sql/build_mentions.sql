-- The cleaned mention rows.
SELECT * EXCLUDE (doc_time) FROM mention_rows
