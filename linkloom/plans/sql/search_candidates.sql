-- The links by search result.
SELECT m.mention_id, e.entity_id, bool_or(trim(s.rank3, ' ') = '1') AS is_top
FROM mention_rows m
JOIN asquery a ON trim(a.mid1, ' ') = m.mid
JOIN search_result s ON trim(s.query1, ' ') = trim(a.word3, ' ') AND s.rank3 IS NOT NULL
JOIN build_entities e ON e.entity_id = trim(s.eid2, ' ')
GROUP BY ALL
