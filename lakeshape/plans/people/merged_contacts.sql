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
), members AS (
    SELECT person_id, statecode, createdon, modifiedon,
        (SELECT min(member) FROM reached WHERE reached.person_id = c.person_id) AS cluster_id,
        person_id IN (SELECT person_id FROM personal WHERE kind = 'email') AS own_address,
        person_id IN (SELECT person_id FROM personal WHERE kind = 'telephone') AS own_number,
        nullif(regexp_replace(
            COLUMNS(['full_name', 'email_address', 'telephone', 'home_country', 'mkt_city']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        ), '')
    FROM crm_contact c
), spellings AS (
    SELECT [
        '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA',
        'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ] AS missing
), aged AS (
    SELECT *, row_number() OVER (ORDER BY modifiedon DESC NULLS LAST, person_id DESC) AS age FROM members, spellings
)
SELECT cluster_id, count(*) AS contacts, coalesce(bool_or(statecode = 0), false) AS active,
    any_value(full_name ORDER BY age) FILTER (full_name NOT IN missing) AS full_name,
    any_value(email_address ORDER BY own_address DESC, age) FILTER (email_address NOT IN missing) AS email_address,
    any_value(telephone ORDER BY own_number DESC, age) FILTER (telephone NOT IN missing) AS telephone,
    any_value(home_country ORDER BY age) FILTER (home_country = 'NA' OR home_country NOT IN missing) AS home_country,
    any_value(mkt_city ORDER BY age) FILTER (mkt_city NOT IN missing) AS mkt_city,
    min(createdon) AS first_created
FROM aged
GROUP BY cluster_id
