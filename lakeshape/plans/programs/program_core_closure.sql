WITH RECURSIVE steps AS (
    SELECT DISTINCT program_id, core_id FROM crm_catalog
    WHERE entity = 'program_core' AND statecode = 0
        AND program_id IN (SELECT programid FROM crm_program) AND core_id IN (SELECT programid FROM crm_program)
), walks AS (
    SELECT program_id, core_id, 1 AS hops FROM steps
    UNION
    SELECT walks.program_id, steps.core_id, hops + 1
    FROM walks JOIN steps ON steps.program_id = walks.core_id
    WHERE hops < (SELECT count(*) FROM steps)
)
SELECT program_id, core_id, min(hops) AS hops, core_id NOT IN (SELECT program_id FROM steps) AS is_final
FROM walks
GROUP BY program_id, core_id
