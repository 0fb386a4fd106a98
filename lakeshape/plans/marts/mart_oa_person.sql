WITH prepared AS (
    SELECT *,
        [
            [
                nullif(regexp_replace(part, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
                FOR part IN [letter.name, letter.job_title, letter.place]
            ]
            FOR letter IN coalesce(letters, []) IF letter IS NOT NULL
        ] AS signed,
        [
            nullif(upper(regexp_replace(stay.country, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
            FOR stay IN list_concat(coalesce(trainings, []), coalesce(experiences, []))
        ] AS countries
    FROM oa_applicant
)
SELECT person_id_oa, full_name, email_address, telephone, home_country, years_of_experience, registration_date,
    last_update, transferred_to_crm, greatest(len(list_distinct(countries)) - 1, 0) AS visited_countries,
    len(signed) > 0 AS recommended_oa,
    nullif(array_to_string([array_to_string(parts, ', ') FOR parts IN signed IF parts[1] IS NOT NULL], '; '), '')
        AS recommenders_oa
FROM prepared
