WITH places AS (
    SELECT person_id_oa, [stay.organization FOR stay IN coalesce(trainings, [])] AS studied,
        [stay.organization FOR stay IN coalesce(experiences, [])] AS worked
    FROM oa_applicant
)
SELECT person_id_oa, studied || worked AS extended, [studied, worked] AS nested,
    [{studied_at: studied[n], worked_at: worked[n]} FOR n IN generate_series(1, least(len(studied), len(worked)))]
        AS zipped
FROM places
