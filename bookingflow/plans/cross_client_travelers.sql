-- Bookings whose traveler belongs to another client.
WITH b AS (
    SELECT 'Air' AS booking_type, air_id AS booking_id, client_id, traveler_id FROM air_tickets
    UNION ALL SELECT 'Hotel', hotel_id, client_id, traveler_id FROM hotel_stays
    UNION ALL SELECT 'Chauffeur', chauffeur_id, client_id, primary_traveler_id FROM chauffeur_rides
)
SELECT b.booking_type, b.booking_id, b.client_id AS booking_client_id, b.traveler_id, t.client_id AS traveler_client_id
FROM b JOIN traveler_profiles t ON b.traveler_id = t.traveler_id
WHERE b.client_id IS NOT NULL AND t.client_id IS NOT NULL AND b.client_id <> t.client_id
