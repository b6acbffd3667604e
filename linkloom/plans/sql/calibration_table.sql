-- Predicted and observed accuracy per tenth of probability, without and with refinement.
WITH predicted AS (
    SELECT *, least(floor(round(probability, 9) * 10), 9)::INT AS bucket_no
    FROM (
        SELECT 1 AS round_no, mention_id, entity_id, probability FROM link_marginals
        UNION ALL
        SELECT 2, mention_id, entity_id, probability FROM joint_marginals
    )
    JOIN label_counts USING (mention_id, entity_id)
)
SELECT
    round_no,
    bucket_no,
    count(probability) AS n_links,
    coalesce(sum(labels), 0)::BIGINT AS n_labelled,
    coalesce(sum(true_labels), 0)::BIGINT AS n_correct,
    avg(probability) AS mean_probability,
    n_correct / nullif(n_labelled, 0) AS accuracy
FROM (SELECT (range // 10 + 1)::INT AS round_no, (range % 10)::INT AS bucket_no FROM range(20))
LEFT JOIN predicted USING (round_no, bucket_no)
GROUP BY round_no, bucket_no
