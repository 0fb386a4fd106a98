WITH invoices AS (SELECT DISTINCT * FROM store_dump WHERE entity = 'invoices'),
firsts AS (SELECT * FROM invoices QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id))
SELECT i.row_id AS invoice_id, i.customer_id, f.row_id AS first_invoice_id, f.invoice_date AS first_invoice_date
FROM invoices i LEFT JOIN firsts f ON f.customer_id = i.customer_id
