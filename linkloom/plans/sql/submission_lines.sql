-- The answers as escaped, tab-separated lines.
SELECT array_to_string([
    replace(replace(replace(replace(field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r')
    FOR field IN [query_id, answer]
], chr(9)) AS line_text
FROM link_queries
