WITH offerings AS (
    SELECT *, upper(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS spelt,
        if(regexp_full_match(spelt, '[A-Z]{3}-[0-9]{4}'), spelt, NULL) AS formed,
        try_strptime(
            replace(replace(replace(replace(formed, 'ENE', 'JAN'), 'ABR', 'APR'), 'AGO', 'AUG'), 'DIC', 'DEC'), '%b-%Y'
        ) AS intake_month,
        year(intake_month - INTERVAL 8 MONTH) AS first_year
    FROM crm_catalog o
    WHERE entity = 'product'
        AND NOT EXISTS (SELECT 1 FROM crm_program WHERE programid = o.program_id AND untrueprogram = 1)
)
SELECT record_id AS offering_id, program_id, name AS intake,
    ['winter', 'spring', 'summer', 'autumn'][quarter(intake_month + INTERVAL 1 MONTH)] AS season,
    first_year || '-' || (first_year + 1) AS academic_year, start_date AS starting_date, end_date AS ending_date,
    start_date - 30 AS sales_deadline, CASE statecode WHEN 0 THEN 'Active' WHEN 1 THEN 'Inactive' END AS status,
    commercialized
FROM offerings
