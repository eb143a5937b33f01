-- Bookings carrying any confirmation, record-locator or ticket number found in the air export.
WITH cells AS (
    SELECT confirmation_number AS c FROM air_export UNION ALL SELECT pnr FROM air_export
    UNION ALL SELECT ticket_number FROM air_export
), refs AS (
    SELECT DISTINCT regexp_replace(c, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ref FROM cells
    WHERE c IS NOT NULL AND c NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), stored AS (
    SELECT 'Air' AS booking_type, air_id AS booking_id, 'airline_confirmation' AS ref_column, airline_confirmation AS v FROM air_tickets
    UNION ALL SELECT 'Air', air_id, 'gds_pnr', gds_pnr FROM air_tickets
    UNION ALL SELECT 'Air', air_id, 'ticket_number', ticket_number FROM air_tickets
    UNION ALL SELECT 'Hotel', hotel_id, 'confirmation_number', confirmation_number FROM hotel_stays
    UNION ALL SELECT 'Hotel', hotel_id, 'gds_pnr', gds_pnr FROM hotel_stays
    UNION ALL SELECT 'Chauffeur', chauffeur_id, 'confirmation_number', confirmation_number FROM chauffeur_rides
)
SELECT r.ref, s.booking_type, s.booking_id, s.ref_column FROM refs r JOIN stored s ON s.v = r.ref WHERE r.ref <> ''
