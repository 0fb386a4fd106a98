WITH latest AS (
    SELECT * FROM crm_opportunity QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
)
SELECT opportunity_id, o.person_id, o.createdon::DATE AS created_day, h.record_id AS historic_contact_id,
    h.kind AS contact_type, h.status AS candidate_status
FROM latest o
LEFT JOIN crm_person_record h ON h.person_id = o.person_id AND h.entity = 'history' AND h.statecode = 0
    AND h.start_date <= o.createdon::DATE AND coalesce(h.end_date, DATE 'infinity') > o.createdon::DATE
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY h.start_date DESC, h.record_id DESC) = 1
