WITH contacts AS (
    SELECT *, [
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
        'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ] AS spellings
    FROM crm_contact
)
SELECT person_id, if(telephone IN spellings, NULL, telephone) AS telephone,
    if(home_country IN spellings, NULL, home_country) AS home_country,
    if(mkt_city IN spellings, NULL, mkt_city) AS mkt_city,
    len([1 FOR text IN [c.telephone, c.home_country, c.mkt_city] IF list_contains(spellings, text)])::INTEGER AS nulled
FROM contacts c
