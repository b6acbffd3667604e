-- The lower-case names, and how many entities share each.
SELECT entity_id, text_lc AS name_lc, count(*) OVER (PARTITION BY text_lc) AS n_entities
FROM build_entities
JOIN text_forms ON text = entity_name
WHERE entity_id <> 'NIL0000'
GROUP BY entity_id, text_lc
