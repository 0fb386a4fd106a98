SELECT 'CRM' AS source, person_id AS source_id, full_name, email_address, telephone, home_country, mkt_city, statecode,
    NULL::BOOLEAN AS transferred_to_crm, createdon AS created_at
FROM crm_contact
UNION ALL
SELECT 'OA', person_id_oa, full_name, email_address, telephone, home_country, NULL, NULL, transferred_to_crm,
    registration_date
FROM oa_applicant
