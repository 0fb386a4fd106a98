SELECT 'OA.Person' AS dataset, 'PersonIdOA' AS key_column, count(*) AS row_count, count(*) AS people FROM oa_applicant
UNION ALL
SELECT 'OA.OnlineApplication', 'OnlineApplicationNum', count(application_num), count(application_num) FROM oa_applicant
UNION ALL
SELECT 'OA.AcademicTraining', 'AcademicTrainingNum', count(*), count(DISTINCT person_id_oa)
FROM (SELECT person_id_oa, unnest(trainings) AS detail FROM oa_applicant) WHERE detail IS NOT NULL
UNION ALL
SELECT 'OA.ProfessionalExperience', 'ProfessionalExperienceNum', count(*), count(DISTINCT person_id_oa)
FROM (SELECT person_id_oa, unnest(experiences) AS detail FROM oa_applicant) WHERE detail IS NOT NULL
UNION ALL
SELECT 'OA.AdmissionTest', 'TestNumber', count(*), count(DISTINCT person_id_oa)
FROM (SELECT person_id_oa, unnest(tests) AS detail FROM oa_applicant) WHERE detail IS NOT NULL
UNION ALL
SELECT 'OA.LanguageCompetence', 'LanguageCompetenceIdOA', count(*), count(DISTINCT person_id_oa)
FROM (SELECT person_id_oa, unnest(languages) AS detail FROM oa_applicant) WHERE detail IS NOT NULL
UNION ALL
SELECT 'OA.NationalityRecord', 'NationalityRecordIdOA', count(*), count(DISTINCT person_id_oa)
FROM (SELECT person_id_oa, unnest(nationalities) AS detail FROM oa_applicant) WHERE detail IS NOT NULL
UNION ALL
SELECT 'OA.AppliedInstitution', 'AppliedInstitutionNum', count(*), count(DISTINCT person_id_oa)
FROM (SELECT person_id_oa, unnest(institutions) AS detail FROM oa_applicant) WHERE detail IS NOT NULL
