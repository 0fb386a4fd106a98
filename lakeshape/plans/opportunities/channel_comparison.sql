WITH latest AS (
    SELECT * FROM crm_opportunity QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
)
SELECT c.initial_contact_category AS person_channel, o.initial_contact_category AS opportunity_channel,
    count(*) AS opportunities, count(DISTINCT person_id) AS people, count(*) FILTER (o.statecode = 1) AS won,
    count(*) FILTER (o.statecode = 2) AS lost, won / nullif(won + lost, 0) AS win_rate
FROM latest o JOIN crm_contact c USING (person_id)
WHERE c.statecode = 0
GROUP BY person_channel, opportunity_channel
