-- Each mention's choice after three passes in which related choices in its document add 2 to a link.
WITH RECURSIVE related AS MATERIALIZED (
    SELECT trim(source_eid, ' ') AS entity_id, trim(target_eid, ' ') AS neighbour FROM page_link
    UNION
    SELECT trim(target_eid, ' '), trim(source_eid, ' ') FROM page_link
), placed AS MATERIALIZED (
    SELECT DISTINCT mention_id, mid, doc_id, entity_id
    FROM mention_rows
    JOIN link_marginals USING (mention_id)
    WHERE entity_id <> 'NIL0000'
), supporters AS MATERIALIZED (
    SELECT own.mention_id, own.entity_id, other.mention_id AS supporter, other.entity_id AS neighbour
    FROM placed own
    JOIN placed other ON other.doc_id = own.doc_id AND other.mid <> own.mid AND other.entity_id <> own.entity_id
    SEMI JOIN related r ON r.entity_id = own.entity_id AND r.neighbour = other.entity_id
), choices AS (
    SELECT 0 AS pass, mention_id, entity_id, score FROM link_all_mentions
    UNION ALL
    SELECT c.pass + 1, l.mention_id, l.entity_id, l.score + if(s.mention_id IS NULL, 0, 2) AS boosted
    FROM choices c
    JOIN link_marginals l ON l.mention_id = c.mention_id
    LEFT JOIN (
        SELECT DISTINCT u.mention_id, u.entity_id
        FROM supporters u
        JOIN choices chosen ON chosen.mention_id = u.supporter AND chosen.entity_id = u.neighbour
    ) s ON s.mention_id = l.mention_id AND s.entity_id = l.entity_id
    WHERE c.pass < 3
    QUALIFY row_number() OVER (PARTITION BY l.mention_id ORDER BY boosted DESC, l.entity_id) = 1
)
SELECT mention_id, c.entity_id, c.score, c.entity_id <> s.entity_id AS changed
FROM choices c
JOIN link_all_mentions s USING (mention_id)
WHERE c.pass = 3
