-- The answer to each query.
SELECT query_id, answer FROM query_winners
