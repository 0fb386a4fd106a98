WITH catalog AS (
    SELECT entity, statecode, corporate_id,
        nullif(COLUMNS(['record_id', 'name', 'name_es', 'category', 'program_id', 'school_id', 'core_id']), '')
    FROM crm_catalog
), labels AS (
    SELECT attributename AS attribute, attributevalue AS code, nullif(value, '') AS label
    FROM crm_stringmap WHERE objecttypecode = 'program' AND langid = 1033
), programs AS (
    SELECT *, regexp_replace(nullif(name, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS crm_label,
        coalesce(nullif(shortname, ''), crm_label) AS short_name,
        coalesce(nullif(longname, ''), short_name) AS long_name
    FROM crm_program
), schools AS (
    SELECT link.program_id, school.name
    FROM catalog link JOIN catalog school ON school.record_id = link.school_id
    WHERE link.entity = 'program_school' AND school.entity = 'school' AND school.statecode = 0
), cores AS (
    SELECT link.program_id, core.long_name, core.short_name
    FROM catalog link JOIN programs core ON core.programid = link.core_id
    WHERE link.entity = 'program_core' AND link.statecode = 0
)
SELECT DISTINCT
    nullif(p.programid, '') AS program_id,
    regexp_replace(coalesce(nullif(location_displayname, ''), 'N/A'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        AS location,
    p.createdon AS creation_date,
    regexp_replace(coalesce(nullif(dirigidoa, ''), 'N/A'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS aimed_at,
    coalesce(nullif(languageidname, ''), 'N/A') AS language,
    coalesce(nullif(studytype_displayname, ''), 'N/A') AS study_type,
    crm_label,
    if(cores.program_id IS NULL, p.short_name, cores.short_name) AS short_name,
    if(corporateprogramid <> 0 AND corporateprogramid <= 1000000, corporateprogramid, NULL) AS corporate_program_id,
    coalesce(nullif(campusplace_displayname, ''), 'N/A') AS campus,
    nullif(statecode_displayname, '') AS status,
    coalesce(nullif(format_displayname, ''), 'N/A') AS format,
    regexp_replace(coalesce(nullif(directoridname, ''), 'N/A'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS director,
    if(cores.program_id IS NULL, p.long_name, cores.long_name) AS long_name,
    nullif(programtypeid, '') AS program_type_id,
    regexp_replace(coalesce(nullif(secretaryidname, ''), 'N/A'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        AS secretary,
    coalesce(nullif(belongto_displayname, ''), 'N/A') AS belong_to,
    coalesce(nullif(agrupationid, ''), '4F4C54C3-4A70-4588-8F11-C5E919A9CE75') AS program_group_id,
    t.corporate_id AS corporate_program_type_id,
    if(t.record_id IS NULL, NULL, coalesce(t.category, 'N/A')) AS program_category,
    if(t.record_id IS NULL, NULL, coalesce(t.name, t.name_es, 'N/A')) AS program_type,
    schools.name AS school,
    coalesce(g.name, 'N/A') AS program_group,
    (SELECT min(label) FROM labels WHERE attribute = 'academiccatalog' AND code = academiccatalog)
        AS is_in_academic_catalog,
    (SELECT min(label) FROM labels WHERE attribute = 'comercialcatalog' AND code = comercialcatalog)
        AS is_in_commercial_catalog,
    (SELECT min(label) FROM labels WHERE attribute = 'programtype' AND code = programtype) AS plus_system_program_type,
    coalesce((SELECT min(label) FROM labels WHERE attribute = 'untrueprogram' AND code = untrueprogram), 'No')
        AS is_untrue_program,
    (SELECT min(label) FROM labels WHERE attribute = 'commercialized' AND code = p.commercialized) AS commercialized
FROM programs p
LEFT JOIN catalog t ON t.record_id = p.programtypeid AND t.entity = 'programtype'
LEFT JOIN catalog g ON g.record_id = p.agrupationid AND g.entity = 'agrupation' AND g.statecode = 0
LEFT JOIN schools ON schools.program_id = p.programid
LEFT JOIN cores ON cores.program_id = p.programid
