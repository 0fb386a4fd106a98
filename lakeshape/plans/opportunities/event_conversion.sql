WITH latest AS (
    SELECT * FROM crm_opportunity QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
), guests AS (
    SELECT e.record_id AS event_id, e.start_date AS event_date, r.person_id, r.status = 'Confirmed attendance' AS came,
        EXISTS (
            SELECT 1 FROM latest o
            WHERE o.person_id = r.person_id AND o.createdon::DATE BETWEEN e.start_date AND e.start_date + 90
        ) AS followed
    FROM crm_catalog e
    LEFT JOIN crm_person_record r ON r.event_id = e.record_id AND r.entity = 'registration' AND r.statecode = 0
    WHERE e.entity = 'event' AND e.statecode = 0
)
SELECT event_id, event_date, count(DISTINCT person_id) AS registered,
    count(DISTINCT person_id) FILTER (came) AS attended,
    count(DISTINCT person_id) FILTER (came AND followed) AS converted
FROM guests
GROUP BY event_id, event_date
