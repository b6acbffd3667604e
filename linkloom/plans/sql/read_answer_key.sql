-- Each id of each well-formed line of the key.
SELECT line_no, unnest(range(1, len(fields)))::INT AS answer_no, fields[1] AS query_id, unnest(fields[2:]) AS answer
FROM answer_file_lines
WHERE file_kind = 'key' AND reason IS NULL
