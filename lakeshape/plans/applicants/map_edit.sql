SELECT person_id_oa, entry.name AS language, entry.level_number
FROM oa_applicant, unnest(languages) WITH ORDINALITY AS element(entry, place)
WHERE entry.name NOT IN ('French', 'Spanish')
QUALIFY place = max(place) OVER (PARTITION BY person_id_oa, entry.name) AND coalesce(entry.level_number >= 3, true)
UNION ALL
SELECT person_id_oa, 'Spanish', 1 FROM oa_applicant
