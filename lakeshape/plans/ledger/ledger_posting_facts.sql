WITH chart AS (
    SELECT upper(nullif(dataareaid, '')) AS company, nullif(accountnum, '') AS accountnum, true AS charted,
        min(nullif(accountname, '')) AS accountname, min(accountpltype) AS code
    FROM erp_ledgertable
    GROUP BY ALL
), postings AS (
    SELECT nullif(COLUMNS(['dataareaid', 'voucher', 'accountnum', 'dimension', 'txt', 'currencycode']), ''),
        upper(nullif(dataareaid, '')) AS company, recid, transdate, amountmst, createddatetime
    FROM erp_ledgertrans
)
SELECT dataareaid, recid, company, year(transdate)::INTEGER AS posting_year, transdate, voucher, accountnum,
    charted IS NOT NULL AS in_chart, accountname,
    CASE WHEN code BETWEEN 0 AND 10 THEN [
        'Profit and loss', 'Revenue', 'Cost', 'Balance', 'Asset', 'Liability', 'Header', 'Empty header',
        'Page header', 'Total', 'Group total'
    ][code + 1] END AS ledger_account_type,
    dimension, txt, amountmst, currencycode, createddatetime
FROM postings LEFT JOIN chart USING (company, accountnum)
