WITH latest AS (
    SELECT * FROM crm_opportunity QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
)
SELECT opportunity_id, person_id, program_id, offering_id,
    (
        SELECT record_id FROM crm_person_record r
        WHERE r.entity = 'registration' AND r.statecode = 0 AND r.person_id = o.person_id AND r.createdon <= o.createdon
        ORDER BY r.createdon, record_id LIMIT 1
    ) AS event_reg_id,
    (
        SELECT min(value) FROM crm_stringmap
        WHERE objecttypecode = 'opportunity' AND langid = 1033
            AND attributename = 'statuscode' AND attributevalue = statuscode
    ) AS opportunity_status,
    start_date AS starting_date, end_date AS ending_date, online_application_date, online_application_progress,
    initial_contact_category AS opp_initial_contact_category, initial_contact AS opp_initial_contact,
    createdon AS creation_date, modifiedon AS last_update
FROM latest o
WHERE person_id IN (SELECT person_id FROM crm_contact WHERE statecode = 0)
