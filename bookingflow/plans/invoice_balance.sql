-- Total minus paid of every invoice.
SELECT invoice_id, total_amount, paid_amount, CAST(total_amount - paid_amount AS DECIMAL(11, 2)) AS balance_due
FROM client_invoices
