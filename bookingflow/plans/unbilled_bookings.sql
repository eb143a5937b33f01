-- Bookings with no invoice, an unknown invoice, or another client's invoice.
WITH b AS (
    SELECT 'Air' AS booking_type, air_id AS booking_id, client_id, invoice_id FROM air_tickets
    UNION ALL SELECT 'Hotel', hotel_id, client_id, invoice_id FROM hotel_stays
    UNION ALL SELECT 'Chauffeur', chauffeur_id, client_id, invoice_id FROM chauffeur_rides
), r AS (
    SELECT b.*, CASE
        WHEN b.invoice_id IS NULL THEN 'no_invoice'
        WHEN i.invoice_id IS NULL THEN 'unknown_invoice'
        WHEN b.client_id IS NOT NULL AND i.client_id IS NOT NULL AND b.client_id <> i.client_id THEN 'other_client'
    END AS reason
    FROM b LEFT JOIN client_invoices i ON b.invoice_id = i.invoice_id
)
SELECT booking_type, booking_id, client_id, invoice_id, reason FROM r WHERE reason IS NOT NULL
