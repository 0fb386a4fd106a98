WITH labels AS (
    SELECT attributename AS attribute, attributevalue AS code, value AS label
    FROM crm_stringmap WHERE objecttypecode = 'program' AND langid = 1033
)
SELECT programid AS program_id, longname AS name, shortname AS short_name, t.category, t.name AS program_type,
    g.name AS program_group, format_displayname AS format, languageidname AS language,
    (SELECT min(label) FROM labels WHERE attribute = 'academiccatalog' AND code = academiccatalog)
        AS in_academic_catalog,
    (SELECT min(label) FROM labels WHERE attribute = 'comercialcatalog' AND code = comercialcatalog)
        AS in_commercial_catalog,
    statecode_displayname AS status,
    (SELECT min(label) FROM labels WHERE attribute = 'commercialized' AND code = p.commercialized) AS commercialized
FROM crm_program p
LEFT JOIN crm_catalog t ON t.record_id = programtypeid AND t.entity = 'programtype'
LEFT JOIN crm_catalog g ON g.record_id = agrupationid AND g.entity = 'agrupation'
WHERE untrueprogram IS DISTINCT FROM 1
