-- Each active user's view of the bookings starting from 2025-03-01 to 2025-03-31.
WITH b AS (
    SELECT 'Air' AS booking_type, air_id AS booking_id, departure_date AS service_date, client_id, traveler_id
    FROM air_tickets WHERE departure_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
    UNION ALL
    SELECT 'Hotel', hotel_id, check_in_date, client_id, traveler_id
    FROM hotel_stays WHERE check_in_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
    UNION ALL
    SELECT 'Chauffeur', chauffeur_id, date, client_id, primary_traveler_id
    FROM chauffeur_rides WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
), up AS (
    SELECT b.* FROM b JOIN client_accounts c ON b.client_id = c.cid JOIN traveler_profiles t ON b.traveler_id = t.traveler_id
), u AS (SELECT * FROM agency_users WHERE is_active),
admins AS (SELECT id FROM u WHERE lower(rtrim(role)) = 'admin'),
grants AS (
    SELECT DISTINCT id AS user_id, CAST(x AS BIGINT) AS client_id
    FROM (SELECT id, unnest(CASE WHEN json_valid(clients_access_to) AND json_type(clients_access_to) = 'ARRAY'
                                 THEN from_json(clients_access_to, '["VARCHAR"]') END) AS x
          FROM u WHERE coalesce(lower(rtrim(role)), '') <> 'admin')
    WHERE regexp_full_match(x, '-?[0-9]+')
)
SELECT g.user_id, up.booking_type, up.booking_id, up.service_date, up.client_id FROM up JOIN grants g ON up.client_id = g.client_id
UNION ALL
SELECT ad.id, up.booking_type, up.booking_id, up.service_date, up.client_id FROM up CROSS JOIN admins ad
