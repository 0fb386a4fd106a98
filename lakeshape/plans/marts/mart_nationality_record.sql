SELECT record_id AS nationality_record_id, person_id, country AS nationality, kind AS document_type, detail AS document
FROM crm_person_record
WHERE entity = 'nationality' AND statecode = 0 AND person_id IN (SELECT person_id FROM crm_contact WHERE statecode = 0)
