WITH ranked AS (
    SELECT parent_id, sum(amount) FILTER (status = 'Approved') AS approved,
        list(f ORDER BY status IS DISTINCT FROM 'Approved', createdon DESC NULLS LAST, record_id) AS slot
    FROM crm_admission f WHERE entity = 'fellowship' AND statecode = 0
    GROUP BY parent_id
)
SELECT g.record_id AS financial_aid_id, g.parent_id AS enrollment_id, g.status AS financial_aid_status,
    if(g.status = 'Granted', coalesce(approved, 0), 0)::DECIMAL(18, 2) AS amount_granted,
    g.revision, g.direct_award, g.clause_accepted,
    slot[1].name AS fellowship1, slot[1].kind AS fellowship1_type,
    slot[1].status AS fellowship1_status, slot[1].amount AS fellowship1_amount,
    slot[2].name AS fellowship2, slot[2].kind AS fellowship2_type,
    slot[2].status AS fellowship2_status, slot[2].amount AS fellowship2_amount,
    slot[3].name AS fellowship3, slot[3].kind AS fellowship3_type,
    slot[3].status AS fellowship3_status, slot[3].amount AS fellowship3_amount,
    g.last_status_change
FROM crm_admission g LEFT JOIN ranked ON ranked.parent_id = g.record_id
WHERE g.entity = 'grant' AND g.statecode = 0 AND g.parent_id IN (
    SELECT record_id FROM crm_admission
    WHERE entity = 'admission' AND person_id IN (SELECT person_id FROM crm_contact WHERE statecode = 0)
)
