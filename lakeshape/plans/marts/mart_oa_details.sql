SELECT mart, person_id_oa, (place - 1)::INTEGER AS list_index, num, name, organization, country, start_date, end_date,
    score, level_number, document, area, transferred_to_crm
FROM (
    SELECT 'AcademicTraining' AS mart, person_id_oa, transferred_to_crm, place, detail.*
    FROM oa_applicant, unnest(trainings) WITH ORDINALITY AS element(detail, place) WHERE detail IS NOT NULL
    UNION ALL BY NAME
    SELECT 'ProfessionalExperience' AS mart, person_id_oa, transferred_to_crm, place, detail.*
    FROM oa_applicant, unnest(experiences) WITH ORDINALITY AS element(detail, place) WHERE detail IS NOT NULL
    UNION ALL BY NAME
    SELECT 'AdmissionTest' AS mart, person_id_oa, transferred_to_crm, place, detail.*
    FROM oa_applicant, unnest(tests) WITH ORDINALITY AS element(detail, place) WHERE detail IS NOT NULL
    UNION ALL BY NAME
    SELECT 'LanguageCompetence' AS mart, person_id_oa, transferred_to_crm, place, detail.*
    FROM oa_applicant, unnest(languages) WITH ORDINALITY AS element(detail, place) WHERE detail IS NOT NULL
    UNION ALL BY NAME
    SELECT 'NationalityRecord' AS mart, person_id_oa, transferred_to_crm, place, detail.*
    FROM oa_applicant, unnest(nationalities) WITH ORDINALITY AS element(detail, place) WHERE detail IS NOT NULL
    UNION ALL BY NAME
    SELECT 'AppliedInstitution' AS mart, person_id_oa, transferred_to_crm, place, detail.*
    FROM oa_applicant, unnest(institutions) WITH ORDINALITY AS element(detail, place) WHERE detail IS NOT NULL
)
