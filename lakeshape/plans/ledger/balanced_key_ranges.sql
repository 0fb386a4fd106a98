WITH numbered AS (
    SELECT dataareaid, recid, row_number() OVER (ORDER BY dataareaid, recid) - 1 AS place, count(*) OVER () AS n
    FROM erp_ledgertrans
)
SELECT (place * least(n, 16) // n)::INTEGER AS range_no,
    arg_min(dataareaid, place) AS first_dataareaid, arg_min(recid, place) AS first_recid,
    arg_max(dataareaid, place) AS last_dataareaid, arg_max(recid, place) AS last_recid, count(*) AS range_rows
FROM numbered
GROUP BY range_no
