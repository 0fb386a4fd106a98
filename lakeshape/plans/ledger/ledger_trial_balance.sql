WITH monthly AS (
    SELECT upper(dataareaid) AS company, accountnum, date_trunc('month', transdate)::DATE AS month_start,
        count(*) AS postings,
        coalesce(sum(amountmst) FILTER (amountmst > 0), 0)::DECIMAL(28, 2) AS debit,
        coalesce(-sum(amountmst) FILTER (amountmst < 0), 0)::DECIMAL(28, 2) AS credit
    FROM erp_ledgertrans WHERE transdate IS NOT NULL
    GROUP BY ALL
)
SELECT company, accountnum, month_start,
    (SELECT min(accountname) FROM erp_ledgertable a WHERE upper(dataareaid) = company AND a.accountnum = m.accountnum)
        AS accountname,
    postings, debit, credit,
    (sum(debit - credit) OVER (PARTITION BY company, accountnum ORDER BY month_start))::DECIMAL(28, 2)
        AS closing_balance
FROM monthly m
