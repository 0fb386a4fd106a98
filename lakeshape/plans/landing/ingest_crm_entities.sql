WITH stacked AS (
    SELECT 'contact' AS entity, person_id::VARCHAR AS id, statecode = 0 AS landed FROM crm_contact
    UNION ALL SELECT 'opportunity', opportunity_id::VARCHAR, true FROM crm_opportunity
    UNION ALL SELECT 'program', programid, true FROM crm_program
    UNION ALL SELECT 'stringmap', stringmapid, true FROM crm_stringmap
    UNION ALL SELECT entity, record_id::VARCHAR, statecode = 0 FROM crm_admission
        WHERE entity IN ('admission', 'grant', 'fellowship')
    UNION ALL SELECT entity, record_id::VARCHAR, statecode = 0 FROM crm_person_record WHERE entity = 'nationality'
    UNION ALL SELECT entity, record_id, statecode = 0 FROM crm_catalog
        WHERE entity IN ('agrupation', 'school', 'program_core')
    UNION ALL SELECT entity, record_id, isdisabled = 0 FROM crm_catalog WHERE entity = 'businessunit'
    UNION ALL SELECT entity, record_id, true FROM crm_catalog
        WHERE entity IN ('programtype', 'product', 'program_school', 'team')
), entities AS (
    SELECT unnest([
        'contact', 'opportunity', 'program', 'stringmap', 'admission', 'grant', 'fellowship', 'nationality',
        'agrupation', 'school', 'program_core', 'businessunit', 'programtype', 'product', 'program_school', 'team'
    ]) AS entity
)
SELECT entity, count(id) AS source_rows, count(id) FILTER (landed) AS landed_rows,
    count(DISTINCT id) FILTER (landed) AS landed_keys
FROM entities LEFT JOIN stacked USING (entity)
GROUP BY entity
