-- Active credits expiring from 2025-03-01 through 90 days later, per client, traveler, airline and currency.
SELECT client_id, traveler_id, airline, currency, count(*) AS credits,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount, min(expiration_date) AS earliest_expiration
FROM airline_credits
WHERE lower(rtrim(status)) = 'active'
  AND expiration_date BETWEEN DATE '2025-03-01' AND CAST(DATE '2025-03-01' + INTERVAL 90 DAY AS DATE)
GROUP BY client_id, traveler_id, airline, currency
