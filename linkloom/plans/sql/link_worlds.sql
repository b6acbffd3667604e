-- The mass of each of a link's four worlds: the exponential of the weights of the rules that it satisfies.
SELECT mention_id, entity_id, x, y, exp(sum(if(
    CASE factor_kind WHEN 'imply' THEN NOT x OR y WHEN 'imply_not' THEN NOT x OR NOT y ELSE x END, weight, 0
))) AS mass
FROM (FROM candidate_factors UNION ALL BY NAME FROM refinement_factors),
    (VALUES (false, false), (false, true), (true, false), (true, true)) worlds(x, y)
GROUP BY ALL
