-- The rows and documents of each text, per month and overall.
SELECT mention_text, time_span, count(*) AS n_rows, count(DISTINCT doc_id) AS n_docs
FROM (
    SELECT
        trim(word4, ' ') AS mention_text,
        trim(replace(replace(docid3, 'DOC_', ''), '.sgm', ''), ' ') AS doc_id,
        unnest([strftime(make_timestamp(epoch_us(doc_time)), '%Y-%m'), 'ALL']) AS time_span
    FROM mention
    WHERE word4 IS NOT NULL AND docid3 IS NOT NULL
)
WHERE time_span IS NOT NULL
GROUP BY ALL
