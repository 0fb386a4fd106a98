WITH stripped AS (
    SELECT person_id,
        regexp_replace(
            COLUMNS(['full_name', 'email_address', 'telephone', 'mkt_city', 'description']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        )
    FROM crm_contact
)
SELECT *, upper(full_name) AS name_upper,
    array_to_string(list_transform(
            regexp_extract_all(full_name, '\pL+|\PL'), lambda run: upper(run[1]) || lower(run[2:])), '') AS name_title
FROM stripped
