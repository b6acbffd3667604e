-- The probability of each link as a candidate and after refinement.
SELECT
    mention_id,
    entity_id,
    sum(mass) FILTER (x) / sum(mass) AS round1_probability,
    sum(mass) FILTER (y) / sum(mass) AS probability
FROM link_worlds
GROUP BY ALL
