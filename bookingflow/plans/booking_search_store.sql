-- Every air, hotel and chauffeur booking with its distinct reference numbers, edge white space removed.
WITH stored AS (
    SELECT 'Air' AS booking_type, air_id AS booking_id, client_id, traveler_id, departure_date AS service_date,
           [airline_confirmation, gds_pnr, ticket_number] AS cells FROM air_tickets
    UNION ALL SELECT 'Hotel', hotel_id, client_id, traveler_id, check_in_date, [confirmation_number, gds_pnr] FROM hotel_stays
    UNION ALL SELECT 'Chauffeur', chauffeur_id, client_id, primary_traveler_id, date, [confirmation_number] FROM chauffeur_rides
)
SELECT booking_type, booking_id, client_id, traveler_id, service_date,
       list_sort(list_distinct([nullif(regexp_replace(c, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') FOR c IN cells])) AS refs
FROM stored
