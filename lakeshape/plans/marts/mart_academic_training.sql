SELECT record_id AS academic_training_id, person_id, name AS title, level_name AS education_level,
    kind AS academic_discipline, organization AS institution, detail AS average_grade, country, city,
    start_date AS starting_date, end_date AS ending_date
FROM crm_person_record
WHERE entity = 'training' AND statecode = 0 AND person_id IN (SELECT person_id FROM crm_contact WHERE statecode = 0)
