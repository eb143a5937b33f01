-- Bookings entered per booked_by user, UTC month of entry and booking type.
WITH b AS (
    SELECT 'Air' AS booking_type, air_id AS booking_id, booked_by, created_at FROM air_tickets
    UNION ALL SELECT 'Hotel', hotel_id, booked_by, created_at FROM hotel_stays
    UNION ALL SELECT 'Chauffeur', chauffeur_id, booked_by, created_at FROM chauffeur_rides
), m AS (
    SELECT booked_by, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, booking_type,
           count(DISTINCT booking_id) AS bookings
    FROM b WHERE booked_by IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.booked_by, u.first_name || ' ' || u.last_name AS agent_name, m.month, m.booking_type, m.bookings
FROM m LEFT JOIN agency_users u ON u.id = m.booked_by
