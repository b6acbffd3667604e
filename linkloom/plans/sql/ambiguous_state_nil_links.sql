-- The NIL links of mentions asked about with an ambiguous place name or code.
SELECT DISTINCT mention_id, 'NIL0000' AS entity_id
FROM mention_rows
WHERE mid IN (SELECT trim(mid1, ' ') FROM asquery JOIN word_list ON list_name = 'ambcode' AND word1 = word3)
