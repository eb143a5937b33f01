-- Sent or overdue invoices with a positive balance past their effective due date on 2025-03-01.
WITH i AS (
    SELECT invoice_id, client_id, invoice_number, currency, status,
           coalesce(due_date, CAST(invoice_date + to_days(CAST(coalesce(payment_terms, 30) AS INTEGER)) AS DATE))
               AS effective_due_date,
           CAST(total_amount - paid_amount AS DECIMAL(11, 2)) AS balance_due
    FROM client_invoices
)
SELECT invoice_id, client_id, invoice_number, currency, effective_due_date, balance_due,
       CAST(DATE '2025-03-01' - effective_due_date AS INTEGER) AS days_late
FROM i
WHERE lower(rtrim(status)) IN ('sent', 'overdue') AND balance_due > 0 AND effective_due_date < DATE '2025-03-01'
