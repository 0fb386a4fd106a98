SELECT DISTINCT link.program_id, s.name AS school
FROM crm_catalog link
JOIN crm_program p ON p.programid = link.program_id AND p.untrueprogram IS DISTINCT FROM 1
JOIN crm_catalog s ON s.record_id = link.school_id AND s.entity = 'school' AND s.statecode = 0
WHERE link.entity = 'program_school'
