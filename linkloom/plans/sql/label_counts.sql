-- How many labels, and how many true ones, each link has.
SELECT mention_id, entity_id, count(is_correct) AS labels, count(*) FILTER (is_correct) AS true_labels
FROM union_candidates
LEFT JOIN label_links USING (mention_id, entity_id)
GROUP BY ALL
