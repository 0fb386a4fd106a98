WITH tests AS (
    SELECT *, nullif(regexp_replace(detail, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS result,
        CASE
            WHEN kind = 'Score' AND regexp_full_match(result, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'score'
            WHEN kind = 'Multiscore' THEN 'multiscore'
            ELSE 'literal'
        END AS route
    FROM crm_person_record
    WHERE entity = 'test' AND statecode = 0 AND person_id IN (SELECT person_id FROM crm_contact WHERE statecode = 0)
)
SELECT record_id AS admission_test_id, person_id, program_id, name AS test_name, kind AS test_grade_type,
    if(route = 'score', result, NULL)::DOUBLE AS score, if(route = 'multiscore', result, NULL) AS multiscore,
    if(route = 'literal', result, NULL) AS literal_grade, min_value, max_value, status AS channel,
    start_date AS test_date, createdon AS creation_date
FROM tests
