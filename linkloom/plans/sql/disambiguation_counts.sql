-- The links and entities of each disambiguation page.
SELECT feature_value AS title, count(*) AS n_links, count(DISTINCT entity_id) AS n_entities
FROM trimmed_features
WHERE feature_name = 'wikidisambiguation'
GROUP BY title
