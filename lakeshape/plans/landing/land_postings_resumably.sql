SELECT nullif(dataareaid, '') AS dataareaid, recid, nullif(accountnum, '') AS accountnum, transdate,
    nullif(voucher, '') AS voucher, nullif(txt, '') AS txt, amountmst, nullif(currencycode, '') AS currencycode,
    nullif(dimension, '') AS dimension, createddatetime
FROM erp_ledgertrans
