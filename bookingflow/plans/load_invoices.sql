WITH folded AS (
    SELECT *, lower(strip_accents(rtrim(invoice_number))) AS number, coalesce(invoice_date < DATE '2025-01-01', false) AS stored
    FROM client_invoices
), repeated AS (
    SELECT number FROM folded WHERE number IS NOT NULL GROUP BY number HAVING count(*) > 1
), judged AS (
    SELECT invoice_id, client_id, invoice_number, list_filter([
        CASE WHEN lower(strip_accents(rtrim(payment_method))) NOT IN
                  ('credit card', 'check', 'wire transfer', 'ach', 'other') THEN 'bad_payment_method' END,
        CASE WHEN lower(strip_accents(rtrim(status))) NOT IN
                  ('draft', 'sent', 'paid', 'overdue', 'cancelled') THEN 'bad_status' END,
        CASE WHEN client_id IS NULL OR invoice_number IS NULL OR invoice_date IS NULL OR total_amount IS NULL
             THEN 'missing_value' END,
        CASE WHEN number IN (SELECT number FROM repeated) THEN 'repeated_number' END,
        CASE WHEN agent_id NOT IN (SELECT id FROM agency_users) THEN 'unknown_agent' END,
        CASE WHEN client_id NOT IN (SELECT cid FROM client_accounts) THEN 'unknown_client' END], lambda x: x IS NOT NULL) AS violations
    FROM folded WHERE NOT stored
)
SELECT *, len(violations) = 0 AS accepted FROM judged
