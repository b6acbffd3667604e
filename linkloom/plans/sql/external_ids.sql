-- The answer that stands for each mapped entity.
SELECT entity_id, min(external_id) AS external_id FROM id_map GROUP BY entity_id
