WITH latest AS (
    SELECT * FROM crm_opportunity QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
), earlier AS (
    SELECT * FROM crm_opportunity WHERE modifiedon < TIMESTAMP '2016-01-01'
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
), compared AS (
    SELECT n.opportunity_id, o.opportunity_id IS NULL AS inserted, o.statecode AS old_statecode,
        n.statecode AS new_statecode,
        nullif(concat_ws(',',
            if(o.end_date IS DISTINCT FROM n.end_date, 'end_date', NULL),
            if(o.offering_id IS DISTINCT FROM n.offering_id, 'offering_id', NULL),
            if(o.online_application_progress IS DISTINCT FROM n.online_application_progress,
                'online_application_progress', NULL),
            if(o.program_id IS DISTINCT FROM n.program_id, 'program_id', NULL),
            if(o.statecode IS DISTINCT FROM n.statecode, 'statecode', NULL),
            if(o.statuscode IS DISTINCT FROM n.statuscode, 'statuscode', NULL)
        ), '') AS differing
    FROM latest n LEFT JOIN earlier o ON o.opportunity_id = n.opportunity_id
)
SELECT opportunity_id,
    CASE WHEN inserted THEN 'inserted' WHEN differing IS NULL THEN 'unchanged' ELSE 'updated' END AS change_type,
    if(inserted, NULL, differing) AS changed_columns, old_statecode, new_statecode
FROM compared
