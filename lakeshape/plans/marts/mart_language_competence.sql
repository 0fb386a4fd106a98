SELECT record_id AS language_competence_id, person_id, name AS language, level_number, level_name AS level
FROM crm_person_record
WHERE entity = 'language' AND statecode = 0 AND person_id IN (SELECT person_id FROM crm_contact WHERE statecode = 0)
QUALIFY row_number() OVER (PARTITION BY person_id, name ORDER BY level_number DESC NULLS LAST, record_id) = 1
