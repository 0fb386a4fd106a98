SELECT dataareaid, recid, row_number() OVER (ORDER BY dataareaid, recid) AS row_num FROM erp_ledgertrans
