-- Each run of two and three words of each mention row.
SELECT
    mention_id,
    token_offset::INT AS token_offset,
    n_tokens,
    array_to_string(words[token_offset + 1 : token_offset + n_tokens], ' ') AS phrase
FROM (
    SELECT *, unnest(range(len(words) - n_tokens + 1)) AS token_offset
    FROM (SELECT mention_id, words, unnest([2, 3]) AS n_tokens FROM mention_rows JOIN text_forms ON text = mention_text)
)
