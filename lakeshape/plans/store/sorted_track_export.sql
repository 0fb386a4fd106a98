SELECT row_number() OVER (ORDER BY album_id NULLS LAST, row_id) - 1 AS row_index, album_id, row_id AS track_id,
    nullif(name, '') AS name, unit_price
FROM (SELECT DISTINCT * FROM store_dump WHERE entity = 'tracks')
