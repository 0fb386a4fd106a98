WITH usable AS (
    SELECT person_id_oa,
        [e FOR e IN coalesce(languages, []) IF e.name IS NOT NULL AND e.level_number IS NOT NULL] AS entries
    FROM oa_applicant
), searched AS (
    SELECT *, [e.num FOR e IN entries IF e.name = 'English' AND e.level_number = 5] AS hits FROM usable
)
SELECT person_id_oa, len(list_distinct([e.level_number || ':' || e.name FOR e IN entries]))::INTEGER AS map_size,
    len(hits) > 0 AS has_key, hits[-1] AS found_num
FROM searched
