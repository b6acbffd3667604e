-- The lines that the scorer rejects.
SELECT file_kind, line_no, run_name, line_text, reason FROM answer_file_lines WHERE reason IS NOT NULL
