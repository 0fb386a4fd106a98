WITH ranked AS (
    SELECT parent_id, amount,
        status = 'Approved' AND row_number() OVER (
            PARTITION BY parent_id, status ORDER BY createdon DESC NULLS LAST, record_id
        ) > 3 AS hidden
    FROM crm_admission WHERE entity = 'fellowship' AND statecode = 0
)
SELECT record_id AS financial_aid_id, status AS financial_aid_status, count(*) AS fellowships,
    count(*) FILTER (hidden) AS hidden_approved,
    coalesce(sum(ranked.amount) FILTER (hidden), 0)::DECIMAL(28, 2) AS hidden_amount
FROM crm_admission JOIN ranked ON ranked.parent_id = record_id
WHERE entity = 'grant' AND statecode = 0 AND crm_admission.parent_id IN (
    SELECT record_id FROM crm_admission
    WHERE entity = 'admission' AND person_id IN (SELECT person_id FROM crm_contact WHERE statecode = 0)
)
GROUP BY record_id, status
HAVING count(*) > 3
