-- Each word of each mention row.
SELECT mention_id, unnest(words) AS token FROM mention_rows JOIN text_forms ON text = mention_text
