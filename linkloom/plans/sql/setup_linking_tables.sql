-- The size of each base table, and the raw rows rejected for it.
SELECT
    'entities' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM entity WHERE eid1 IS NULL OR word2 IS NULL) AS n_rejected
FROM build_entities
UNION ALL
SELECT 'mentions', count(*), (SELECT count(*) FROM mention WHERE mid1 IS NULL OR sentid2 IS NULL OR docid3 IS NULL)
FROM mention_rows
UNION ALL SELECT 'entity_types', count(*), 0 FROM build_entity_types
UNION ALL SELECT 'id_map', count(*), 0 FROM id_map
UNION ALL SELECT 'queries', count(*), 0 FROM eval_query
