-- Former clients with the number of child rows still referencing them.
WITH refs AS (
    SELECT client_id FROM traveler_profiles UNION ALL SELECT client_id FROM air_tickets
    UNION ALL SELECT client_id FROM hotel_stays UNION ALL SELECT client_id FROM chauffeur_rides
    UNION ALL SELECT client_id FROM airline_credits UNION ALL SELECT client_id FROM client_invoices
), n AS (SELECT client_id, count(*) AS k FROM refs GROUP BY client_id)
SELECT c.cid, CAST(coalesce(n.k, 0) AS BIGINT) AS referencing_rows, coalesce(n.k, 0) = 0 AS deletable
FROM client_accounts c LEFT JOIN n ON n.client_id = c.cid
WHERE lower(rtrim(c.status)) = 'former'
