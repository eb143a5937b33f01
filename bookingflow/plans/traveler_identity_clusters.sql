-- Travelers linked through a shared passport number or e-mail, grouped into connected clusters.
WITH RECURSIVE k AS (
    SELECT traveler_id, 'p:' || upper(regexp_replace(passport_1_number, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS link FROM traveler_profiles
    WHERE regexp_replace(passport_1_number, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
    UNION
    SELECT traveler_id, 'e:' || lower(regexp_replace(primary_email, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) FROM traveler_profiles WHERE regexp_replace(primary_email, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
), e AS (
    SELECT a.traveler_id AS s, b.traveler_id AS d FROM k a JOIN k b ON a.link = b.link AND a.traveler_id <> b.traveler_id
), reach(s, d) AS (
    SELECT s, s FROM e
    UNION
    SELECT r.s, e.d FROM reach r JOIN e ON r.d = e.s
), c AS (SELECT s AS traveler_id, min(d) AS cluster_id FROM reach GROUP BY s)
SELECT c.traveler_id, c.cluster_id, count(*) OVER (PARTITION BY c.cluster_id) AS cluster_size,
       (SELECT count(DISTINCT t2.client_id) FROM c c2 JOIN traveler_profiles t2 ON t2.traveler_id = c2.traveler_id
        WHERE c2.cluster_id = c.cluster_id) AS clients
FROM c
