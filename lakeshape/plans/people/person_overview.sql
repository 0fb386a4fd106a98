WITH latest AS (
    SELECT * FROM crm_opportunity QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
), contacts AS (
    SELECT person_id, statecode,
        nullif(lower(regexp_replace(email_address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS address
    FROM crm_contact
), applications AS (
    SELECT *, lower(regexp_replace(email_address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS address
    FROM oa_applicant WHERE application_num IS NOT NULL
), applied AS (
    SELECT coalesce(
        (
            SELECT person_id FROM crm_admission JOIN contacts USING (person_id)
            WHERE entity = 'admission' AND record_id = a.enrollment_id
        ),
        (SELECT person_id FROM latest JOIN contacts USING (person_id) WHERE latest.opportunity_id = a.opportunity_id),
        (SELECT min(person_id) FROM contacts WHERE contacts.address = a.address)
    ) AS person_id
    FROM applications a
), attended AS (
    SELECT DISTINCT r.person_id, r.event_id
    FROM crm_person_record r JOIN crm_catalog e ON e.entity = 'event' AND e.statecode = 0 AND e.record_id = r.event_id
    WHERE r.entity = 'registration' AND r.statecode = 0 AND r.status = 'Confirmed attendance'
), aid AS (
    SELECT a.person_id, f.amount
    FROM crm_admission f
    JOIN crm_admission g
        ON g.entity = 'grant' AND g.statecode = 0 AND g.status = 'Granted' AND g.record_id = f.parent_id
    JOIN crm_admission a ON a.entity = 'admission' AND a.record_id = g.parent_id
    WHERE f.entity = 'fellowship' AND f.statecode = 0 AND f.status = 'Approved'
)
SELECT person_id,
    (SELECT count(*) FROM attended WHERE person_id = c.person_id) AS events_attended,
    (SELECT count(*) FROM latest WHERE person_id = c.person_id) AS opportunities,
    (SELECT count(*) FROM latest WHERE person_id = c.person_id AND statecode = 1) AS won,
    (SELECT count(*) FROM applied WHERE person_id = c.person_id) AS online_applications,
    (SELECT count(*) FROM crm_admission WHERE person_id = c.person_id AND entity = 'admission' AND statecode = 0)
        AS enrollments,
    (SELECT coalesce(sum(amount), 0) FROM aid WHERE person_id = c.person_id)::DECIMAL(28, 2) AS aid_granted
FROM contacts c
WHERE statecode = 0
