SELECT person_id, nullif(full_name, '') AS full_name, gender, nullif(email_address, '') AS email_address,
    nullif(telephone, '') AS telephone, nullif(mkt_city, '') AS mkt_city, school_fit,
    nullif(description, '') AS description, modifiedon
FROM crm_contact
WHERE statecode = 0
