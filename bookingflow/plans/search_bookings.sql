-- Client 1's bookings of every stored booking table dated in the first half of 2025.
SELECT 'Air' AS booking_type, air_id AS booking_id, departure_date AS service_date, client_id, traveler_id, agent_id
FROM air_tickets WHERE departure_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND client_id = 1
UNION ALL
SELECT 'Hotel', hotel_id, check_in_date, client_id, traveler_id, agent_id
FROM hotel_stays WHERE check_in_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND client_id = 1
UNION ALL
SELECT 'Chauffeur', chauffeur_id, date, client_id, primary_traveler_id, agent_id
FROM chauffeur_rides WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND client_id = 1
