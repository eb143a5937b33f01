-- Every traveler's bookings numbered by date (nulls last), type and id.
WITH b AS (
    SELECT traveler_id, 'Air' AS booking_type, air_id AS booking_id, departure_date AS service_date, client_id FROM air_tickets
    UNION ALL SELECT traveler_id, 'Hotel', hotel_id, check_in_date, client_id FROM hotel_stays
    UNION ALL SELECT primary_traveler_id, 'Chauffeur', chauffeur_id, date, client_id FROM chauffeur_rides
)
SELECT traveler_id,
       CAST(row_number() OVER (PARTITION BY traveler_id ORDER BY service_date NULLS LAST, booking_type, booking_id) AS INTEGER) AS seq,
       booking_type, booking_id, service_date, client_id
FROM b WHERE traveler_id IS NOT NULL
