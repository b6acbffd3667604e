-- The entities that shared external ids connect, by transitive closure.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT entity_id FROM build_entities WHERE entity_id <> 'NIL0000'
), mapped AS (
    SELECT DISTINCT external_id, entity_id FROM id_map JOIN nodes USING (entity_id)
), reached AS (
    SELECT entity_id, entity_id AS other FROM nodes
    UNION
    SELECT r.entity_id, b.entity_id
    FROM reached r
    JOIN mapped a ON a.entity_id = r.other
    JOIN mapped b ON b.external_id = a.external_id
)
SELECT entity_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY entity_id
