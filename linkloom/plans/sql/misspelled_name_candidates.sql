-- The unknown texts that are one edit from a name. The shorter of the two is the longer less one code
-- point, or both lose the one at the same place. Place 0 stands for the whole text.
WITH variants AS (
    SELECT text, place, if(place = 0, text, substr(text, 1, place - 1) || substr(text, place + 1)) AS rest
    FROM (SELECT text, unnest(range(length(text) + 1)) AS place FROM text_forms)
)
SELECT DISTINCT t.text AS mention_text, e.entity_id
FROM variants t
JOIN variants n ON n.rest = t.rest AND (t.place = n.place OR t.place = 0 OR n.place = 0)
JOIN build_entities e ON e.entity_name = n.text AND e.entity_id <> 'NIL0000'
WHERE length(t.text) >= 6
    AND t.text IN (SELECT mention_text FROM mention_rows)
    AND t.text NOT IN (SELECT entity_name FROM build_entities)
