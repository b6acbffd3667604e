-- Every spelling of every entity.
WITH spellings AS (
    SELECT entity_name AS alias_text, entity_id, 'name' AS source FROM build_entities
    UNION ALL SELECT trim(anchor, ' '), trim(target_eid, ' '), 'anchor' FROM page_link
    UNION ALL
    SELECT feature_value, entity_id, feature_name FROM trimmed_features
    WHERE feature_name IN ('wikiredirect', 'wikidisambiguation')
), aliases AS (
    SELECT
        alias_text,
        entity_id,
        bool_or(source = 'name') AS is_name,
        bool_or(source = 'wikiredirect') AS is_redirect,
        bool_or(source = 'wikidisambiguation') AS is_disambiguation,
        count(*) FILTER (source = 'anchor') AS n_links
    FROM spellings
    WHERE alias_text <> '' AND entity_id <> 'NIL0000' AND entity_id IN (SELECT entity_id FROM build_entities)
    GROUP BY ALL
)
SELECT *, n_links / nullif(sum(n_links) OVER same_text, 0) AS link_share, count(*) OVER same_text AS n_entities
FROM aliases
WINDOW same_text AS (PARTITION BY alias_text)
