-- The answers of the runs without a malformed line.
SELECT line_no, run_name, fields[1] AS query_id, fields[2] AS answer
FROM answer_file_lines
WHERE file_kind = 'run'
QUALIFY count(reason) OVER (PARTITION BY run_name) = 0
