-- The cleaned mention rows, one per query, with their time.
SELECT
    trim(m.mid1, ' ') || coalesce('#' || trim(a.qid2, ' '), '') AS mention_id,
    trim(m.mid1, ' ') AS mid,
    trim(replace(replace(m.docid3, 'DOC_', ''), '.sgm', ''), ' ') AS doc_id,
    trim(m.sentid2, ' ') AS sentence_id,
    trim(m.word4, ' ') AS mention_text,
    trim(a.qid2, ' ') AS query_id,
    m.doc_time
FROM mention m
LEFT JOIN asquery a ON a.mid1 = m.mid1
WHERE m.mid1 IS NOT NULL AND m.sentid2 IS NOT NULL AND m.docid3 IS NOT NULL
