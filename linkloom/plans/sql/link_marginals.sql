-- The score and probability of each link.
SELECT mention_id, entity_id, sum(weight::DECIMAL(9, 3))::DOUBLE AS score, 1 / (1 + exp(-score)) AS probability
FROM candidate_factors
GROUP BY mention_id, entity_id
