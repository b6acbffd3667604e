-- Each mention row with its mention's best link.
SELECT * FROM mention_rows JOIN link_all_mentions USING (mention_id)
