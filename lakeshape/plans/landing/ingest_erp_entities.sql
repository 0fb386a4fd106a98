SELECT entity, dataareaid, count(*) AS landed_rows, count(DISTINCT nullif(accountnum, '')) AS accounts,
    sum(amountmst)::DECIMAL(28, 2) AS amount_total, coalesce(sum(length(txt)), 0)::BIGINT AS text_chars
FROM (
    SELECT 'LEDGERTRANS' AS entity, dataareaid, accountnum, amountmst, txt FROM erp_ledgertrans
    UNION ALL SELECT 'LEDGERTABLE', dataareaid, accountnum, NULL, accountname FROM erp_ledgertable
)
GROUP BY entity, dataareaid
