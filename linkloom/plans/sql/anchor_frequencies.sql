-- The page links per target and text.
SELECT trim(target_eid, ' ') AS entity_id, trim(p.anchor, ' ') AS anchor, count(*) AS frequency
FROM page_link p
WHERE target_eid IS NOT NULL AND p.anchor IS NOT NULL
GROUP BY 1, 2
