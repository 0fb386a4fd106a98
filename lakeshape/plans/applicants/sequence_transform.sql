SELECT person_id_oa, n, [i * i FOR i IN range(1, n + 1)] AS squares, [2 * i FOR i IN range(n)] AS evens,
    [i % 2 FOR i IN range(n)] AS parities,
    [{code: (65 + i)::INTEGER, letter: chr((65 + i)::INTEGER)} FOR i IN range(least(n, 25))] AS alphabet
FROM (SELECT person_id_oa, coalesce(len(interests), 0)::INTEGER AS n FROM oa_applicant)
