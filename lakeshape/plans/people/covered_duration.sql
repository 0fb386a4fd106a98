WITH jobs AS (
    SELECT person_id, start_date, coalesce(end_date, DATE '2017-04-01') AS until
    FROM crm_person_record
    WHERE entity = 'experience' AND statecode = 0 AND person_id IS NOT NULL AND until >= start_date
), worked AS (
    SELECT person_id, count(DISTINCT day) FILTER (day < until) AS days
    FROM (SELECT person_id, until, unnest(generate_series(start_date, until, INTERVAL 1 DAY)) AS day FROM jobs)
    GROUP BY person_id
)
SELECT person_id, days, days / 365.25::DOUBLE AS years FROM worked
