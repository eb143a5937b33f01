-- Air bookings departing from 2025-03-01 through 90 days later whose traveler has no passport valid six months past departure.
SELECT a.air_id, a.traveler_id, a.client_id, a.departure_date, t.passport_1_expiration_date,
       t.passport_2_expiration_date,
       CASE WHEN t.passport_1_expiration_date IS NULL AND t.passport_2_expiration_date IS NULL THEN 'no_passport'
            ELSE 'expires_too_soon' END AS reason
FROM air_tickets a JOIN traveler_profiles t ON a.traveler_id = t.traveler_id
WHERE a.departure_date BETWEEN DATE '2025-03-01' AND CAST(DATE '2025-03-01' + INTERVAL 90 DAY AS DATE)
  AND coalesce(lower(rtrim(a.ticket_status)), '') NOT IN ('voided', 'refunded')
  AND NOT (coalesce(t.passport_1_expiration_date >= CAST(a.departure_date + INTERVAL 6 MONTH AS DATE), false)
           OR coalesce(t.passport_2_expiration_date >= CAST(a.departure_date + INTERVAL 6 MONTH AS DATE), false))
