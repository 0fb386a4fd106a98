WITH jobs AS (
    SELECT person_id, start_date, coalesce(end_date, DATE '2017-04-01') AS until
    FROM crm_person_record
    WHERE entity = 'experience' AND statecode = 0 AND person_id IS NOT NULL AND until >= start_date
), starts AS (
    SELECT DISTINCT person_id, start_date AS segment_start FROM jobs j
    WHERE NOT EXISTS (
        SELECT 1 FROM jobs earlier
        WHERE earlier.person_id = j.person_id AND earlier.start_date < j.start_date AND earlier.until >= j.start_date
    )
)
SELECT jobs.person_id, segment_start, max(until) AS segment_end, max(until) - segment_start AS days, count(*) AS jobs
FROM jobs ASOF JOIN starts ON starts.person_id = jobs.person_id AND jobs.start_date >= segment_start
GROUP BY jobs.person_id, segment_start
