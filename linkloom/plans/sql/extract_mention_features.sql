-- The text features of each mention row.
SELECT mention_id, mention_text, abbreviation, text_lc, alphanumeric, alphanumeric_lc, len(words)::INT AS num_words
FROM mention_rows
JOIN text_forms ON text = mention_text
