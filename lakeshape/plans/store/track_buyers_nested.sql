WITH store AS (SELECT DISTINCT * FROM store_dump), purchases AS (
    SELECT line.track_id,
        row_number() OVER (PARTITION BY line.track_id ORDER BY line.invoice_id NULLS LAST, line.row_id) - 1 AS place,
        {
            name: upper(nullif(customer.first_name, '') || ' ' || nullif(customer.last_name, '')),
            company: coalesce(nullif(customer.company, ''), 'N/A'),
            unit_price: line.unit_price,
            quantity: line.quantity
        } AS buyer
    FROM store line
    LEFT JOIN store invoice ON invoice.entity = 'invoices' AND invoice.row_id = line.invoice_id
    LEFT JOIN store customer ON customer.entity = 'customers' AND customer.row_id = invoice.customer_id
    WHERE line.entity = 'invoice_items' AND line.track_id IS NOT NULL
), named AS (
    SELECT *, regexp_replace(nullif(name, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped,
        array_to_string(list_transform(
            regexp_extract_all(stripped, '\pL+|\PL'), lambda run: upper(run[1]) || lower(run[2:])), '') AS title
    FROM store
)
SELECT track.row_id AS track_id, nullif(track.name, '') AS track_name, nullif(track.composer, '') AS composer,
    track.unit_price, upper(album.stripped) AS album_title, artist.title AS artist_name,
    nullif(genre.name, '') AS genre_name, nullif(medium.name, '') AS media_name,
    (SELECT list(buyer ORDER BY place) FROM purchases WHERE purchases.track_id = track.row_id) AS users
FROM store track
LEFT JOIN named album ON album.entity = 'albums' AND album.row_id = track.album_id
LEFT JOIN named artist ON artist.entity = 'artists' AND artist.row_id = album.artist_id
LEFT JOIN store genre ON genre.entity = 'genres' AND genre.row_id = track.genre_id
LEFT JOIN store medium ON medium.entity = 'media_types' AND medium.row_id = track.media_type_id
WHERE track.entity = 'tracks'
