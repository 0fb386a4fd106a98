SELECT record_id AS historic_contact_id, person_id, start_date AS initial_date, end_date AS final_date,
    kind AS contact_type, status AS candidate_status, NULL::VARCHAR AS geographical_area, country,
    NULL::VARCHAR AS province
FROM crm_person_record
WHERE entity = 'history'
