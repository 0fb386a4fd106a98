WITH named AS (
    SELECT parent_id, regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name
    FROM crm_admission WHERE entity = 'recommender' AND statecode = 0
)
SELECT record_id AS enrollment_id, offering_id, person_id, status AS enrollment_status, fee_paid,
    (SELECT string_agg(n.name, ', ' ORDER BY n.name) FROM named n WHERE n.parent_id = a.record_id AND n.name <> '')
        AS recommenders,
    opportunity_id, last_status_change, modifiedon AS last_update
FROM crm_admission a
WHERE entity = 'admission' AND statecode = 0 AND person_id IN (SELECT person_id FROM crm_contact WHERE statecode = 0)
