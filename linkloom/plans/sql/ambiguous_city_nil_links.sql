-- The NIL links of mentions asked about with a state that is also a town.
WITH towns AS (
    SELECT entity_id FROM build_entity_types WHERE raw_type = '/location/citytown'
    INTERSECT
    SELECT entity_id FROM title_qualifiers
), states AS (
    SELECT trim(word1, ' ') FROM word_list WHERE list_name = 'usstate'
    INTERSECT
    SELECT featurevalue2 FROM entity_feature
    WHERE feature_name = 'wikidisambiguation' AND trim(eid1, ' ') IN (FROM towns)
)
SELECT DISTINCT mention_id, 'NIL0000' AS entity_id
FROM mention_rows
WHERE mid IN (SELECT trim(mid1, ' ') FROM asquery WHERE trim(word3, ' ') IN (FROM states))
