-- What each surviving entity has once the rows of its duplicates count as its own.
WITH owners AS (SELECT entity_id AS id, cluster_id AS owner FROM duplicate_entity_clusters)
SELECT
    entity_id,
    cluster_size - 1 AS n_retired,
    (SELECT count(DISTINCT trim(word2, ' ')) FROM entity, owners WHERE trim(eid1, ' ') = id AND owner = cluster_id)
        AS n_names,
    (
        SELECT count(DISTINCT (trim(feature_name, ' '), trim(featurevalue2, ' ')))
        FROM entity_feature, owners
        WHERE trim(eid1, ' ') = id AND owner = cluster_id AND feature_name IS NOT NULL AND featurevalue2 IS NOT NULL
    ) AS n_features,
    (SELECT count(DISTINCT trim(query1, ' ')) FROM search_result, owners WHERE trim(eid2, ' ') = id AND owner = cluster_id)
        AS n_search_texts,
    (SELECT count(*) FROM page_link, owners WHERE trim(target_eid, ' ') = id AND owner = cluster_id) AS n_links_in,
    (SELECT count(*) FROM page_link, owners WHERE trim(source_eid, ' ') = id AND owner = cluster_id) AS n_links_out,
    (SELECT min(external_id) FROM id_map, owners WHERE id_map.entity_id = id AND owner = cluster_id) AS external_id
FROM duplicate_entity_clusters
WHERE entity_id = cluster_id
