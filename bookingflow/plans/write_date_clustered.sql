-- Air bookings with the first day of their departure month.
SELECT air_id, client_id, departure_date, CAST(date_trunc('month', departure_date) AS DATE) AS departure_month
FROM air_tickets
