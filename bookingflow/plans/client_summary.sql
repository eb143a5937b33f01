-- One row per client with agent names and distinct child counts.
SELECT c.cid, c.name, c.type, c.status, c.primary_email,
       l.first_name || ' ' || l.last_name AS lead_agent_name,
       a.first_name || ' ' || a.last_name AS assigned_agent_name,
       CAST(coalesce(tc.n, 0) AS BIGINT) AS total_travelers,
       CAST(coalesce(ac.n, 0) AS BIGINT) AS total_air_bookings,
       CAST(coalesce(hc.n, 0) AS BIGINT) AS total_hotel_bookings
FROM client_accounts c
LEFT JOIN agency_users l ON l.id = c.lead_agent_1
LEFT JOIN agency_users a ON a.id = c.assigned_agent_1
LEFT JOIN (SELECT client_id, count(DISTINCT traveler_id) AS n FROM traveler_profiles GROUP BY client_id) tc ON tc.client_id = c.cid
LEFT JOIN (SELECT client_id, count(DISTINCT air_id) AS n FROM air_tickets GROUP BY client_id) ac ON ac.client_id = c.cid
LEFT JOIN (SELECT client_id, count(DISTINCT hotel_id) AS n FROM hotel_stays GROUP BY client_id) hc ON hc.client_id = c.cid
