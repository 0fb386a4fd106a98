SELECT row_id AS track_id, substr(name, 2, 2) AS slice_1_3, substr(name, 5, 3) AS slice_4_7,
    left(right(name, 4), -1) AS slice_tail, contains(name, 'el') AS has_needle,
    (strpos(name, 'el') - 1)::INTEGER AS needle_at
FROM (SELECT DISTINCT * FROM store_dump WHERE entity = 'tracks')
