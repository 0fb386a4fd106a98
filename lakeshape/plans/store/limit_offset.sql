WITH numbered AS (
    SELECT row_number() OVER (ORDER BY name NULLS LAST, row_id) AS row_num, row_id AS track_id, name
    FROM (SELECT DISTINCT * FROM store_dump WHERE entity = 'tracks')
)
SELECT if(row_num <= 5, 'head', 'page') AS slice, * FROM numbered WHERE row_num <= 5 OR row_num BETWEEN 101 AND 200
