WITH store AS (SELECT DISTINCT * FROM store_dump), totals AS (
    SELECT genre.row_id AS genre_id, genre.name AS genre_name, artist.row_id AS artist_id, artist.name AS artist_name,
        coalesce(sum(line.quantity), 0)::BIGINT AS units, coalesce(sum(line.quantity * line.unit_price), 0) AS revenue,
        count(DISTINCT invoice.customer_id) AS buyers
    FROM store line
    JOIN store track ON track.entity = 'tracks' AND track.row_id = line.track_id
    JOIN store genre ON genre.entity = 'genres' AND genre.row_id = track.genre_id
    JOIN store album ON album.entity = 'albums' AND album.row_id = track.album_id
    JOIN store artist ON artist.entity = 'artists' AND artist.row_id = album.artist_id
    LEFT JOIN store invoice ON invoice.entity = 'invoices' AND invoice.row_id = line.invoice_id
    WHERE line.entity = 'invoice_items'
    GROUP BY ALL
)
SELECT genre_id, (row_number() OVER (PARTITION BY genre_id ORDER BY units DESC, artist_id))::INTEGER AS artist_rank,
    genre_name, artist_id, artist_name, units, revenue, buyers
FROM totals
QUALIFY artist_rank <= 3
