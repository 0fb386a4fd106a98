WITH owned AS (
    SELECT 'crm_person_record' AS table_name, entity, r.person_id AS named, c.person_id AS found, c.statecode
    FROM crm_person_record r LEFT JOIN crm_contact c ON c.person_id = r.person_id
    UNION ALL
    SELECT 'crm_admission', entity, r.person_id, c.person_id, c.statecode
    FROM crm_admission r LEFT JOIN crm_contact c ON c.person_id = r.person_id
    WHERE entity = 'admission'
    UNION ALL
    SELECT 'crm_admission', r.entity, r.parent_id, o.record_id, o.statecode
    FROM crm_admission r
    LEFT JOIN crm_admission o
        ON o.record_id = r.parent_id AND o.entity = if(r.entity = 'fellowship', 'grant', 'admission')
    WHERE r.entity IN ('recommender', 'grant', 'fellowship')
)
SELECT table_name, entity, count(*) AS row_count, count(*) - count(named) AS null_owner,
    count(named) - count(found) AS unknown_owner,
    count(found) FILTER (statecode IS DISTINCT FROM 0) AS inactive_owner,
    count(found) FILTER (statecode = 0) AS active_owner
FROM owned
GROUP BY table_name, entity
