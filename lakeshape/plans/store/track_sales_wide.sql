WITH stripped AS (
    SELECT DISTINCT * REPLACE (
        regexp_replace(nullif(name, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name,
        regexp_replace(nullif(first_name, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS first_name,
        regexp_replace(nullif(last_name, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS last_name,
        regexp_replace(nullif(company, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS company
    )
    FROM store_dump
), store AS (
    SELECT *, row_number() OVER (PARTITION BY entity, album_id ORDER BY row_id) AS place,
        array_to_string(list_transform(
            regexp_extract_all(name, '\pL+|\PL'), lambda run: upper(run[1]) || lower(run[2:])), '') AS title,
        trim(first_name || ' ' || last_name, ' ') AS both_names,
        array_to_string(list_transform(
            regexp_extract_all(both_names, '\pL+|\PL'), lambda run: upper(run[1]) || lower(run[2:])), '') AS full_name
    FROM stripped
)
SELECT track.row_id AS id_cancion, upper(album.name) AS nombre_album,
    if(track.album_id IS NULL, NULL, track.place)::INTEGER AS numero_pista, track.title AS nombre_cancion,
    artist.title AS interprete, genre.name AS genero_musical, medium.name AS tipo_medio,
    customer.full_name AS nombre_completo_cliente, coalesce(customer.company, 'N/A') AS empresa,
    line.invoice_id AS numero_factura, line.row_id AS numero_linea_factura, track.unit_price AS precio_unitario,
    line.quantity AS cantidad
FROM store track
LEFT JOIN store album ON album.entity = 'albums' AND album.row_id = track.album_id
LEFT JOIN store artist ON artist.entity = 'artists' AND artist.row_id = album.artist_id
LEFT JOIN store genre ON genre.entity = 'genres' AND genre.row_id = track.genre_id
LEFT JOIN store medium ON medium.entity = 'media_types' AND medium.row_id = track.media_type_id
LEFT JOIN store line ON line.entity = 'invoice_items' AND line.track_id = track.row_id
LEFT JOIN store invoice ON invoice.entity = 'invoices' AND invoice.row_id = line.invoice_id
LEFT JOIN store customer ON customer.entity = 'customers' AND customer.row_id = invoice.customer_id
WHERE track.entity = 'tracks'
