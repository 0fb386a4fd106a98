WITH versions AS (
    SELECT DISTINCT opportunity_id, modifiedon, person_id, program_id, offering_id, statecode, statuscode,
        row(person_id, program_id, offering_id, statecode, statuscode) AS tracked
    FROM crm_opportunity
), changes AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY opportunity_id ORDER BY modifiedon) AS changed
    FROM versions
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY opportunity_id ORDER BY modifiedon))::INTEGER AS period_no
    FROM changes
)
SELECT opportunity_id, period_no, min(modifiedon) AS valid_from,
    lead(min(modifiedon)) OVER (PARTITION BY opportunity_id ORDER BY period_no) AS valid_to,
    person_id, program_id, offering_id, statecode, statuscode, count(*) AS versions
FROM numbered
GROUP BY opportunity_id, period_no, person_id, program_id, offering_id, statecode, statuscode
