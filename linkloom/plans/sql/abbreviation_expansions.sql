-- The abbreviations and the texts of their document that spell them.
WITH counted AS (
    SELECT doc_id, text, abbreviation, len(words) AS n_words, count(DISTINCT mid) AS n
    FROM mention_rows
    JOIN text_forms ON text = mention_text
    GROUP BY ALL
)
SELECT s.doc_id, s.text AS short_text, l.text AS long_text, s.n AS n_short, l.n AS n_long
FROM counted s
JOIN counted l ON l.doc_id = s.doc_id AND l.abbreviation = s.text
WHERE regexp_full_match(s.text, '[A-Z]{2,}') AND l.n_words >= 2
