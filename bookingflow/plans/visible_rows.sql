-- Pairs of active user and air ticket the user may see.
WITH u AS (SELECT * FROM agency_users WHERE is_active),
admins AS (SELECT id FROM u WHERE lower(rtrim(role)) = 'admin'),
grants AS (
    SELECT DISTINCT id AS user_id, CAST(x AS BIGINT) AS client_id
    FROM (SELECT id, unnest(CASE WHEN json_valid(clients_access_to) AND json_type(clients_access_to) = 'ARRAY'
                                 THEN from_json(clients_access_to, '["VARCHAR"]') END) AS x
          FROM u WHERE coalesce(lower(rtrim(role)), '') <> 'admin')
    WHERE regexp_full_match(x, '-?[0-9]+')
)
SELECT g.user_id, a.air_id, a.client_id FROM air_tickets a JOIN grants g ON a.client_id = g.client_id
UNION ALL
SELECT ad.id, a.air_id, a.client_id FROM air_tickets a CROSS JOIN admins ad
