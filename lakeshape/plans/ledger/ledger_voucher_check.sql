WITH chart AS (SELECT DISTINCT upper(dataareaid) AS owner, accountnum FROM erp_ledgertable)
SELECT upper(dataareaid) AS company, voucher, count(*) AS postings,
    coalesce(sum(amountmst), 0)::DECIMAL(28, 2) AS imbalance, count(*) - count(amountmst) AS null_amounts,
    count(*) - count(chart.accountnum) AS unknown_accounts
FROM erp_ledgertrans p LEFT JOIN chart ON owner = upper(dataareaid) AND chart.accountnum = p.accountnum
WHERE voucher IS NOT NULL
GROUP BY company, voucher
HAVING imbalance <> 0 OR null_amounts <> 0 OR unknown_accounts <> 0
