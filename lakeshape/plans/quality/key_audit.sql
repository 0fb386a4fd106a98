WITH per_key AS (
    SELECT 'crm_opportunity' AS table_name, count(*) AS n, count(DISTINCT t) AS variants
    FROM crm_opportunity t GROUP BY opportunity_id
    UNION ALL
    SELECT 'erp_ledgertable', count(*), count(DISTINCT t)
    FROM (SELECT * REPLACE (upper(dataareaid) AS dataareaid) FROM erp_ledgertable) t GROUP BY dataareaid, accountnum
    UNION ALL
    SELECT 'erp_ledgertrans', count(*), count(DISTINCT t)
    FROM (SELECT * REPLACE (upper(dataareaid) AS dataareaid) FROM erp_ledgertrans) t GROUP BY dataareaid, recid
    UNION ALL
    SELECT 'store_dump', count(*), count(DISTINCT t) FROM store_dump t GROUP BY entity, row_id
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
    coalesce(sum(n - variants), 0)::BIGINT AS surplus_copies, coalesce(max(n), 0) AS max_rows_per_key
FROM (SELECT unnest(['crm_opportunity', 'erp_ledgertable', 'erp_ledgertrans', 'store_dump']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
