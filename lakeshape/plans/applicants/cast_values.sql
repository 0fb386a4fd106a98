WITH typed AS (
    SELECT person_id_oa, years_of_experience AS raw_value,
        regexp_replace(years_of_experience, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text,
        if(regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), try_cast(text AS DOUBLE), NULL) AS n
    FROM oa_applicant
)
SELECT person_id_oa, raw_value, if(isfinite(n), n, NULL) AS as_float,
    if(abs(n) < 1e15 AND n = floor(n), n, NULL)::BIGINT AS as_integer, as_integer::VARCHAR AS as_text,
    coalesce(text <> '', false) AND as_float IS NULL AS failed
FROM typed
