WITH declared AS (
    SELECT column_name, row_number() OVER () AS ordinal,
        CASE WHEN column_type IN ('INTEGER', 'BIGINT') THEN 'integer'
            WHEN column_type = 'VARCHAR' THEN 'text' ELSE lower(column_type) END AS data_kind
    FROM (DESCRIBE crm_contact)
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM crm_contact) ON COLUMNS(*) INTO NAME column_name VALUE text
)
SELECT column_name, ordinal::INTEGER AS ordinal, data_kind, (SELECT count(*) FROM crm_contact) AS row_count,
    count(text) AS non_null, max(length(text)) FILTER (data_kind = 'text') AS max_length
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY column_name, ordinal, data_kind
