SELECT DISTINCT upper(dataareaid) AS dataareaid, nullif(accountnum, '') AS accountnum,
    nullif(accountname, '') AS accountname,
    CASE WHEN accountpltype BETWEEN 0 AND 10 THEN [
        'Profit and loss', 'Revenue', 'Cost', 'Balance', 'Asset', 'Liability', 'Header', 'Empty header',
        'Page header', 'Total', 'Group total'
    ][accountpltype + 1] END AS ledger_account_type
FROM erp_ledgertable
