-- Each used credit's booking id resolved to the booking tables holding it.
SELECT c.credit_id, c.used_for_booking_id,
       list_filter([CASE WHEN a.air_id IS NOT NULL THEN 'Air' END,
                    CASE WHEN r.chauffeur_id IS NOT NULL THEN 'Chauffeur' END,
                    CASE WHEN h.hotel_id IS NOT NULL THEN 'Hotel' END], lambda x: x IS NOT NULL) AS matching_types,
       (CAST(a.air_id IS NOT NULL AS INTEGER) + CAST(r.chauffeur_id IS NOT NULL AS INTEGER)
        + CAST(h.hotel_id IS NOT NULL AS INTEGER)) > 1 AS ambiguous,
       CASE WHEN a.air_id IS NOT NULL THEN a.traveler_id = c.traveler_id END AS same_traveler
FROM airline_credits c
LEFT JOIN air_tickets a ON a.air_id = c.used_for_booking_id
LEFT JOIN chauffeur_rides r ON r.chauffeur_id = c.used_for_booking_id
LEFT JOIN hotel_stays h ON h.hotel_id = c.used_for_booking_id
WHERE c.used_for_booking_id IS NOT NULL
