SELECT record_id AS prof_experience_id, person_id, name AS title, organization, country, city,
    start_date AS starting_date, end_date AS ending_date, statecode
FROM crm_person_record
WHERE entity = 'experience'
