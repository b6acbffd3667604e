-- The links whose entity's qualifier stands in another sentence of the document.
SELECT DISTINCT mention_id, entity_id
FROM union_candidates
JOIN title_qualifiers USING (entity_id)
JOIN mention_rows own USING (mention_id)
WHERE EXISTS (
    SELECT 1 FROM mention_rows other
    WHERE other.doc_id = own.doc_id AND other.mention_text = qualifier AND other.sentence_id <> own.sentence_id
)
