-- Credits still active whose expiration date is before 2025-03-01.
SELECT credit_id, client_id, traveler_id, airline, amount, currency, expiration_date,
       CAST(DATE '2025-03-01' - expiration_date AS INTEGER) AS days_past
FROM airline_credits
WHERE lower(rtrim(status)) = 'active' AND expiration_date < DATE '2025-03-01'
