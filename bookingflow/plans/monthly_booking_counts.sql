-- Bookings and distinct travelers per client, month and booking type.
WITH b AS (
    SELECT 'Air' AS booking_type, air_id AS booking_id, departure_date AS d, client_id, traveler_id FROM air_tickets
    UNION ALL SELECT 'Hotel', hotel_id, check_in_date, client_id, traveler_id FROM hotel_stays
    UNION ALL SELECT 'Chauffeur', chauffeur_id, date, client_id, primary_traveler_id FROM chauffeur_rides
)
SELECT client_id, CAST(date_trunc('month', d) AS DATE) AS month, booking_type,
       count(DISTINCT booking_id) AS bookings, count(DISTINCT traveler_id) AS travelers
FROM b WHERE client_id IS NOT NULL AND d IS NOT NULL
GROUP BY 1, 2, 3
