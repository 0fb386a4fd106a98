SELECT r.record_id AS event_reg_id, r.person_id, e.name AS event_name, e.start_date AS event_date,
    r.createdon AS event_reg_date, e.category AS event_type, r.status AS attendance, e.geographical_area,
    e.country, e.province, e.city, e.venue AS location
FROM crm_person_record r JOIN crm_catalog e ON e.record_id = r.event_id
WHERE r.entity = 'registration' AND r.statecode = 0 AND e.entity = 'event' AND e.statecode = 0
