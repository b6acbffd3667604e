-- The texts of at least one row in a thousand.
SELECT trim(word4, ' ') AS mention_text, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM mention
WHERE word4 IS NOT NULL
GROUP BY mention_text
QUALIFY estimated_rows * 1000 >= total_rows
