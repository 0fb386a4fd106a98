WITH links AS (SELECT DISTINCT program_id, school_id FROM crm_catalog WHERE entity = 'program_school')
SELECT s.record_id AS school_id, f.kind AS fellowship_type, s.name AS school, count(*) AS fellowships,
    count(DISTINCT a.record_id) AS enrollments, coalesce(sum(f.amount), 0)::DECIMAL(28, 2) AS amount_granted
FROM crm_admission f
JOIN crm_admission g ON g.record_id = f.parent_id AND g.entity = 'grant' AND g.statecode = 0 AND g.status = 'Granted'
JOIN crm_admission a ON a.record_id = g.parent_id AND a.entity = 'admission' AND a.statecode = 0
JOIN crm_catalog p ON p.record_id = a.offering_id AND p.entity = 'product'
JOIN links ON links.program_id = p.program_id
JOIN crm_catalog s ON s.record_id = links.school_id AND s.entity = 'school' AND s.statecode = 0
WHERE f.entity = 'fellowship' AND f.statecode = 0 AND f.status = 'Approved'
GROUP BY ALL
