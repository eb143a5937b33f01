-- Outstanding balances of sent or overdue invoices per client, currency and age bucket on 2025-03-01.
WITH i AS (
    SELECT client_id, currency, status,
           DATE '2025-03-01' - coalesce(due_date,
               CAST(invoice_date + to_days(CAST(coalesce(payment_terms, 30) AS INTEGER)) AS DATE)) AS late,
           CAST(total_amount - paid_amount AS DECIMAL(11, 2)) AS balance_due
    FROM client_invoices
), b AS (
    SELECT client_id, currency, balance_due,
           CASE WHEN late <= 0 THEN 'current' WHEN late <= 30 THEN '1-30' WHEN late <= 60 THEN '31-60'
                WHEN late <= 90 THEN '61-90' WHEN late >= 91 THEN '90+' END AS bucket
    FROM i WHERE lower(rtrim(status)) IN ('sent', 'overdue') AND balance_due > 0
)
SELECT client_id, currency, bucket, count(*) AS invoices, CAST(sum(balance_due) AS DECIMAL(21, 2)) AS balance_due
FROM b WHERE bucket IS NOT NULL GROUP BY 1, 2, 3
