WITH numbered AS (
    SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS place
    FROM (SELECT DISTINCT row_id FROM store_dump WHERE entity = 'tracks')
)
SELECT place // 100 AS page_no, min(place) AS row_offset, min(row_id) AS first_id, max(row_id) AS last_id,
    count(*) AS page_rows
FROM numbered
GROUP BY page_no
