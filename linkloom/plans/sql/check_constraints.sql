-- The violations of each declared check of the raw tables.
WITH raw_cells AS (
    SELECT 'entity' AS table_name, unnest(['eid1', 'word2']) AS column_name, unnest([eid1, word2]) AS cell FROM entity
    UNION ALL SELECT 'mention', unnest(['mid1', 'sentid2', 'docid3']), unnest([mid1, sentid2, docid3]) FROM mention
    UNION ALL SELECT 'id_map', unnest(['external_id', 'entity_id']), unnest([external_id, entity_id]) FROM id_map
    UNION ALL
    SELECT 'eval_query', unnest(['query_id', 'doc_id', 'query_text']), unnest([query_id, doc_id, query_text])
    FROM eval_query
    UNION ALL SELECT 'asquery', unnest(['mid1', 'qid2']), unnest([mid1, qid2]) FROM asquery
    UNION ALL SELECT 'mention_feature_type', 'mid1', mid1 FROM mention_feature_type
    UNION ALL SELECT 'entity_feature', 'eid1', eid1 FROM entity_feature
    UNION ALL SELECT 'page_link', 'target_eid', target_eid FROM page_link
    UNION ALL SELECT 'search_result', 'eid2', eid2 FROM search_result
), cells AS (
    SELECT table_name || '.' || column_name AS place, trim(cell, ' ') AS cell FROM raw_cells
), counted AS (
    SELECT
        place,
        'not_null' AS check_kind,
        (SELECT count(*) - count(cell) FROM cells WHERE place = c.place) AS violations
    FROM (
        VALUES ('entity.eid1'), ('entity.word2'), ('mention.mid1'), ('mention.sentid2'), ('mention.docid3'),
            ('id_map.external_id'), ('id_map.entity_id'),
            ('eval_query.query_id'), ('eval_query.doc_id'), ('eval_query.query_text')
    ) c(place)
    UNION ALL
    SELECT place, 'unique', (SELECT count(cell) - count(DISTINCT cell) FROM cells WHERE place = c.place)
    FROM (VALUES ('entity.eid1'), ('mention.mid1'), ('eval_query.query_id')) c(place)
    UNION ALL
    SELECT place, 'reference', (
        SELECT count(cell) FROM cells child
        WHERE child.place = c.place
            AND NOT EXISTS (SELECT 1 FROM cells p WHERE p.place = c.parent AND p.cell = child.cell)
    )
    FROM (
        VALUES ('asquery.mid1', 'mention.mid1'), ('mention_feature_type.mid1', 'mention.mid1'),
            ('asquery.qid2', 'eval_query.query_id'), ('entity_feature.eid1', 'entity.eid1'),
            ('page_link.target_eid', 'entity.eid1'), ('search_result.eid2', 'entity.eid1'),
            ('id_map.entity_id', 'entity.eid1')
    ) c(place, parent)
)
SELECT split_part(place, '.', 1) AS table_name, split_part(place, '.', 2) AS column_name, check_kind, violations
FROM counted
