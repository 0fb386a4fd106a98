SELECT opportunity_id, modifiedon, person_id, nullif(program_id, '') AS program_id, statecode, start_date,
    nullif(initial_contact, '') AS initial_contact
FROM crm_opportunity
