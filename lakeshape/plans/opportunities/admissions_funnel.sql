WITH latest AS (
    SELECT * FROM crm_opportunity QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
), admissions AS (
    SELECT opportunity_id, fee_paid AS paid FROM crm_admission WHERE entity = 'admission' AND statecode = 0
)
SELECT program_id, year(createdon)::INTEGER AS created_year, count(*) AS opportunities,
    count(DISTINCT person_id) AS people,
    count(*) FILTER (opportunity_id IN (SELECT opportunity_id FROM oa_applicant)) AS applied,
    count(*) FILTER (opportunity_id IN (SELECT opportunity_id FROM admissions)) AS with_admission,
    count(*) FILTER (opportunity_id IN (SELECT opportunity_id FROM admissions WHERE paid)) AS fee_paid,
    count(*) FILTER (statecode = 1) AS won, won / opportunities AS win_rate
FROM latest
WHERE person_id IN (SELECT person_id FROM crm_contact WHERE statecode = 0)
GROUP BY program_id, created_year
