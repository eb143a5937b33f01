-- Distinct air bookings and the latest departure per client.
SELECT c.cid, CAST(coalesce(a.n, 0) AS BIGINT) AS air_bookings, a.d AS last_departure
FROM client_accounts c
LEFT JOIN (SELECT client_id, count(DISTINCT air_id) AS n, max(departure_date) AS d FROM air_tickets GROUP BY client_id) a
       ON a.client_id = c.cid
