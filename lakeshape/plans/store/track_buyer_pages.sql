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
    WHERE line.entity = 'invoice_items' AND line.track_id IN (SELECT row_id FROM store WHERE entity = 'tracks')
)
SELECT track_id, place // 100 AS page_no, list(buyer ORDER BY place) AS users FROM purchases GROUP BY ALL
