-- Passports in either slot expiring from 2025-03-01 through 180 days later.
SELECT traveler_id, client_id, 1 AS passport_slot, passport_1_number AS passport_number,
       passport_1_expiration_date AS expiration_date,
       CAST(passport_1_expiration_date - DATE '2025-03-01' AS INTEGER) AS days_left
FROM traveler_profiles
WHERE passport_1_expiration_date BETWEEN DATE '2025-03-01' AND CAST(DATE '2025-03-01' + INTERVAL 180 DAY AS DATE)
UNION ALL
SELECT traveler_id, client_id, 2, passport_2_number, passport_2_expiration_date,
       CAST(passport_2_expiration_date - DATE '2025-03-01' AS INTEGER)
FROM traveler_profiles
WHERE passport_2_expiration_date BETWEEN DATE '2025-03-01' AND CAST(DATE '2025-03-01' + INTERVAL 180 DAY AS DATE)
