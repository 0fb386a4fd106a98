WITH latest AS (
    SELECT * FROM crm_opportunity QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
)
SELECT program_id, count(*) AS opportunities, count(*) FILTER (statecode = 0) AS open_count,
    count(*) FILTER (statecode = 1) AS won_count, count(*) FILTER (statecode = 2) AS lost_count,
    max(modifiedon) AS last_modified
FROM latest
GROUP BY program_id
