-- The forms of every mention text, name, alias and query text.
-- DuckDB lower-cases letter by letter, so the dotted capital I and the final sigma are handled first.
WITH texts AS (
    SELECT trim(word4, ' ') AS text FROM mention
    UNION SELECT entity_name FROM build_entities
    UNION SELECT trim(query_text, ' ') FROM eval_query
    UNION SELECT trim(featurevalue2, ' ') FROM entity_feature
    UNION SELECT trim(anchor, ' ') FROM page_link
), lowered AS (
    SELECT
        text,
        regexp_replace(text, '[^\p{L}\p{N}]', '', 'g') AS alphanumeric,
        [
            lower(regexp_replace(replace(form, 'İ', 'i' || chr(775)), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'))
            FOR form IN [text, alphanumeric]
        ] AS forms
    FROM texts
    WHERE text IS NOT NULL
)
SELECT
    text,
    regexp_replace(text, '[^A-Z]', '', 'g') AS abbreviation,
    forms[1] AS text_lc,
    alphanumeric,
    forms[2] AS alphanumeric_lc,
    regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x85]+') AS words,
    regexp_extract_all(forms[1], '[^\p{Z}\t-\r\x1c-\x1f\x85]+') AS words_lc
FROM lowered
