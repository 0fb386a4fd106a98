WITH RECURSIVE identifiers AS (
    SELECT person_id, 'email' AS kind,
        lower(regexp_replace(email_address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS value
    FROM crm_contact
    UNION ALL SELECT person_id, 'telephone', regexp_replace(telephone, '[^0-9]', '', 'g') FROM crm_contact
), personal AS (
    SELECT * FROM identifiers WHERE value <> '' QUALIFY count(*) OVER (PARTITION BY kind, value) <= 10
), links AS (
    SELECT a.person_id AS one, b.person_id AS other FROM personal a JOIN personal b USING (kind, value)
), reached AS (
    SELECT person_id, person_id AS member FROM crm_contact
    UNION SELECT person_id, other FROM reached JOIN links ON one = member
)
SELECT person_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY person_id
