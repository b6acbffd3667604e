-- The links to kinds of entity that are ruled out.
SELECT DISTINCT mention_id, entity_id, rule_name
FROM union_candidates
JOIN build_entity_types USING (entity_id)
JOIN (
    VALUES ('no_social_network_user', '/internet/social_network_user'),
        ('no_time_event', '/time/event'),
        ('no_family_name', '/people/family_name'),
        ('no_given_name', '/base/givennames/given_name'),
        ('no_film', '/base/wfilmbase/film')
) excluded(rule_name, raw_type) USING (raw_type)
