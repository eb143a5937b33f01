WITH billable AS (
    SELECT 'Air' AS type, air_id AS id, client_id, 'USD' AS currency, ticket_price AS price, tta_ticket_fee AS fee,
           ticket_status AS status, invoice_id FROM air_tickets
    UNION ALL
    SELECT 'Hotel', hotel_id, client_id, coalesce(nullif(upper(trim(currency)), ''), 'USD'), gross_total,
           (SELECT hotel_bookings FROM client_accounts WHERE cid = h.client_id), status, invoice_id FROM hotel_stays h
    UNION ALL
    SELECT 'Ride', chauffeur_id, client_id, 'USD', quoted_rate,
           (SELECT chauffer_booking FROM client_accounts WHERE cid = r.client_id), status, invoice_id FROM chauffeur_rides r
), lines AS (
    SELECT type, id, client_id, currency, price AS service, NULL AS fee FROM billable
    WHERE invoice_id IS NULL AND price IS NOT NULL
      AND coalesce(lower(rtrim(status)), '') NOT IN ('voided', 'refunded', 'cancelled')
    UNION ALL
    SELECT type, id, client_id, 'USD', NULL, fee FROM billable
    WHERE invoice_id IS NULL AND price IS NOT NULL AND fee IS NOT NULL
      AND coalesce(lower(rtrim(status)), '') NOT IN ('voided', 'refunded', 'cancelled')
)
SELECT client_id, currency, DATE '2026-12-31' AS invoice_date,
       DATE '2026-12-31' + CAST(coalesce(any_value(net_terms), 30) AS INTEGER) AS due_date,
       count(DISTINCT (lines.type, id)) AS bookings, coalesce(sum(service), 0) AS services_total,
       coalesce(sum(fee), 0) AS fees_total, coalesce(sum(service), 0) + coalesce(sum(fee), 0) AS total_amount
FROM lines JOIN client_accounts ON cid = client_id
GROUP BY client_id, currency
