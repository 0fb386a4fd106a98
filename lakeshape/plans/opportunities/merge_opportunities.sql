SELECT opportunity_id, person_id, program_id, offering_id, statecode, statuscode, end_date,
    online_application_progress, createdon, modifiedon
FROM crm_opportunity
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
