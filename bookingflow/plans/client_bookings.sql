-- Client 1's bookings dated 2025-02-28 to 2025-03-10, no joins.
SELECT 'Air' AS type, air_id AS id, departure_date AS date,
       segment1_departure_city || ' → ' || segment1_arrival_city AS details
FROM air_tickets WHERE client_id = 1 AND departure_date BETWEEN DATE '2025-02-28' AND DATE '2025-03-10'
UNION ALL
SELECT 'Hotel', hotel_id, check_in_date, hotel_name
FROM hotel_stays WHERE client_id = 1 AND check_in_date BETWEEN DATE '2025-02-28' AND DATE '2025-03-10'
UNION ALL
SELECT 'Chauffeur', chauffeur_id, date, movement_type || ' - ' || vehicle_type
FROM chauffeur_rides WHERE client_id = 1 AND date BETWEEN DATE '2025-02-28' AND DATE '2025-03-10'
ORDER BY date
