WITH jobs AS (
    SELECT person_id, start_date, coalesce(end_date, DATE '2017-04-01') AS until
    FROM crm_person_record
    WHERE entity = 'experience' AND statecode = 0 AND person_id IS NOT NULL AND until >= start_date
), worked AS (
    SELECT person_id, count(DISTINCT day) FILTER (day < until) AS days
    FROM (SELECT person_id, until, unnest(generate_series(start_date, until, INTERVAL 1 DAY)) AS day FROM jobs)
    GROUP BY person_id
), visited AS (
    SELECT person_id,
        count(DISTINCT nullif(upper(regexp_replace(country, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')) AS n
    FROM crm_person_record WHERE entity IN ('experience', 'training') AND statecode = 0
    GROUP BY person_id
), labels AS (
    SELECT attributename AS attribute, attributevalue AS code, value AS label
    FROM crm_stringmap WHERE objecttypecode = 'contact' AND langid = 1033
)
SELECT person_id, full_name,
    (SELECT min(label) FROM labels WHERE attribute = 'gender' AND code = c.gender) AS gender,
    email_address, telephone,
    (SELECT min(label) FROM labels WHERE attribute = 'contact_type' AND code = c.contact_type) AS contact_type,
    (SELECT min(label) FROM labels WHERE attribute = 'candidate_status' AND code = c.candidate_status)
        AS candidate_status,
    interest_type, initial_contact_category, initial_contact, primary_nationality, home_country, mkt_country,
    mkt_geographical_area, mkt_province, mkt_city, days / 365.25::DOUBLE AS total_years_experience,
    subjective_classification, communication_language, greatest(coalesce(n, 0) - 1, 0) AS visited_countries,
    school_fit, modifiedon AS last_update, createdon AS creation_date
FROM crm_contact c LEFT JOIN worked USING (person_id) LEFT JOIN visited USING (person_id)
WHERE statecode = 0
