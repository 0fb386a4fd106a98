WITH used AS (
    SELECT 'contact' AS object_name, attribute, code
    FROM crm_contact UNPIVOT (code FOR attribute IN (gender, contact_type, candidate_status))
    UNION ALL
    SELECT 'program', attribute, code
    FROM crm_program
    UNPIVOT (code FOR attribute IN (programtype, commercialized, academiccatalog, comercialcatalog, untrueprogram))
)
SELECT object_name, attribute, code, uses, min(value) FILTER (langid = 1033) AS label_en,
    min(value) FILTER (langid = 3082) AS label_es
FROM (SELECT *, count(*) AS uses FROM used GROUP BY ALL)
LEFT JOIN crm_stringmap ON objecttypecode = object_name AND attributename = attribute AND attributevalue = code
GROUP BY ALL
