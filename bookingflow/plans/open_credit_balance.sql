WITH open_credits AS (
    SELECT traveler_id, amount, expiration_date,
           upper(regexp_replace(airline, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS airline,
           upper(regexp_replace(currency, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS currency
    FROM airline_credits
    WHERE lower(rtrim(status)) = 'active' AND (expiration_date IS NULL OR expiration_date >= DATE '2025-03-01')
)
SELECT traveler_id, airline, currency, count(*) AS credits, sum(amount) AS balance, min(expiration_date) AS next_expiration
FROM open_credits
GROUP BY ALL
