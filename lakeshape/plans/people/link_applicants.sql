WITH latest AS (
    SELECT * FROM crm_opportunity QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
), contacts AS (
    SELECT person_id,
        nullif(lower(regexp_replace(email_address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS address
    FROM crm_contact
), applicants AS (
    SELECT *, lower(regexp_replace(email_address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS address
    FROM oa_applicant
), found AS (
    SELECT person_id_oa,
        (
            SELECT person_id FROM crm_admission JOIN contacts USING (person_id)
            WHERE entity = 'admission' AND record_id = a.enrollment_id
        ) AS by_enrollment,
        (SELECT person_id FROM latest JOIN contacts USING (person_id) WHERE latest.opportunity_id = a.opportunity_id)
            AS by_opportunity,
        (SELECT min(person_id) FROM contacts WHERE contacts.address = a.address) AS by_email,
        (SELECT count(*) FROM contacts WHERE contacts.address = a.address) AS email_matches
    FROM applicants a
)
SELECT person_id_oa, coalesce(by_enrollment, by_opportunity, by_email) AS person_id,
    CASE
        WHEN by_enrollment IS NOT NULL THEN 'enrollment'
        WHEN by_opportunity IS NOT NULL THEN 'opportunity'
        WHEN by_email IS NOT NULL THEN 'email'
    END AS link_rule,
    email_matches
FROM found
