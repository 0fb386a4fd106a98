SELECT entity AS table_name, count(*) AS dumped_rows, count(DISTINCT row_id) AS distinct_ids, max(row_id) AS max_id,
    coalesce(sum(length(name)), 0)::BIGINT AS name_chars
FROM store_dump
WHERE entity NOT IN ('sqlite_sequence', 'sqlite_stat1')
GROUP BY entity
