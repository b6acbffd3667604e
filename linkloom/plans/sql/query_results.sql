-- The scored links of each query.
SELECT * FROM query_mentions JOIN link_marginals USING (mention_id)
