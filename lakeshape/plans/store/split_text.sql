SELECT row_id AS track_id, (place - 1)::INTEGER AS piece_no, piece, replace(piece, ' ', '') AS compact_piece
FROM (SELECT DISTINCT * FROM store_dump WHERE entity = 'tracks'),
    unnest(string_split(composer, ',')) WITH ORDINALITY AS pieces(piece, place)
