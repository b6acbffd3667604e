-- The lines of the key and of the runs, split at white space, with what is wrong with them.
WITH split AS (
    SELECT *, regexp_split_to_array(rtrim(line_text, E' \t\r\n\f' || chr(11)), '[ \t\r\n\v\f]+') AS fields
    FROM (
        SELECT 'run' AS file_kind, * FROM submission_line
        UNION ALL BY NAME
        SELECT 'key' AS file_kind, * FROM answer_key WHERE NOT starts_with(line_text, '#')
    )
)
SELECT *, CASE
    WHEN fields = [''] THEN 'blank'
    WHEN NOT regexp_full_match(fields[1], 'EL[0-9]+') THEN 'bad_query_id'
    WHEN len(fields) = 1 THEN 'no_answer'
    WHEN len(fields) > 2 AND file_kind = 'run' THEN 'extra_answer'
END AS reason
FROM split
