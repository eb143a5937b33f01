-- Bookings starting from 2025-03-01 to 2025-03-31, with client and ticketing names, in itinerary order.
WITH b AS (
    SELECT 'Air' AS booking_type, air_id AS booking_id, departure_date AS service_date, client_id, traveler_id,
           segment1_departure_city || ' → ' || segment1_arrival_city AS details, airline_confirmation AS confirmation
    FROM air_tickets WHERE departure_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
    UNION ALL
    SELECT 'Hotel', hotel_id, check_in_date, client_id, traveler_id, hotel_name, confirmation_number
    FROM hotel_stays WHERE check_in_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
    UNION ALL
    SELECT 'Chauffeur', chauffeur_id, date, client_id, primary_traveler_id, movement_type || ' - ' || vehicle_type,
           confirmation_number
    FROM chauffeur_rides WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
)
SELECT b.booking_type, b.booking_id, b.service_date, c.name AS client_name,
       upper(t.last_name) || '/' || upper(t.first_name) || coalesce(' ' || upper(t.middle_name), '') AS traveler_name,
       b.details, b.confirmation
FROM b
JOIN client_accounts c ON b.client_id = c.cid
JOIN traveler_profiles t ON b.traveler_id = t.traveler_id
ORDER BY b.service_date, lower(c.name), b.booking_type, b.booking_id
