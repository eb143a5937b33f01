-- Rows referencing a traveler profile that is not its identity cluster's smallest id.
WITH RECURSIVE k AS (
    SELECT traveler_id, 'p:' || upper(regexp_replace(passport_1_number, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS link
    FROM traveler_profiles WHERE regexp_replace(passport_1_number, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
    UNION
    SELECT traveler_id, 'e:' || lower(regexp_replace(primary_email, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
    FROM traveler_profiles WHERE regexp_replace(primary_email, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
), e AS (
    SELECT a.traveler_id AS s, b.traveler_id AS d FROM k a JOIN k b ON a.link = b.link AND a.traveler_id <> b.traveler_id
), reach(s, d) AS (
    SELECT s, s FROM e
    UNION
    SELECT r.s, e.d FROM reach r JOIN e ON r.d = e.s
), c AS (SELECT s AS old_traveler_id, min(d) AS new_traveler_id FROM reach GROUP BY s),
refs AS (
    SELECT 'Air' AS row_type, air_id AS row_id, traveler_id AS t FROM air_tickets
    UNION ALL SELECT 'Hotel', hotel_id, traveler_id FROM hotel_stays
    UNION ALL SELECT 'Credit', credit_id, traveler_id FROM airline_credits
    UNION ALL SELECT 'Chauffeur', chauffeur_id, primary_traveler_id FROM chauffeur_rides
)
SELECT r.row_type, r.row_id, c.old_traveler_id, c.new_traveler_id
FROM refs r JOIN c ON r.t = c.old_traveler_id WHERE c.old_traveler_id <> c.new_traveler_id
