WITH stays AS (
    SELECT person_id, upper(regexp_replace(country, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS code,
        bool_or(entity = 'training') AS for_study, bool_or(entity = 'experience') AS for_work
    FROM crm_person_record
    WHERE entity IN ('training', 'experience') AND statecode = 0 AND person_id IS NOT NULL AND code <> ''
    GROUP BY ALL
)
SELECT person_id,
    coalesce(list(code ORDER BY code) FILTER (for_study), []) AS studied,
    coalesce(list(code ORDER BY code) FILTER (for_work), []) AS worked,
    list(code ORDER BY code) AS in_either,
    coalesce(list(code ORDER BY code) FILTER (for_study AND for_work), []) AS in_both,
    list_sort(list_distinct(studied || ['ES'])) AS studied_plus_home,
    coalesce(list(code ORDER BY code) FILTER (for_work AND code <> 'ES'), []) AS worked_abroad
FROM stays
GROUP BY person_id
