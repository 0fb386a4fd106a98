WITH latest AS (
    SELECT * FROM crm_opportunity QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY modifiedon DESC) = 1
)
SELECT opportunity_id, initial_contact_category, initial_contact,
    (
        SELECT count(*) FROM crm_contact c
        WHERE c.initial_contact_category IS NOT DISTINCT FROM o.initial_contact_category
            AND c.initial_contact IS NOT DISTINCT FROM o.initial_contact
    ) AS contacts_null_safe,
    (
        SELECT count(*) FROM crm_contact c
        WHERE c.initial_contact_category = o.initial_contact_category AND c.initial_contact = o.initial_contact
    ) AS contacts_strict
FROM latest o
