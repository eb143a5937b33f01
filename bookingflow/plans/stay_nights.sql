-- Nights of every transient stay and whether check-out follows check-in.
SELECT hotel_id, check_in_date, check_out_date, CAST(check_out_date - check_in_date AS INTEGER) AS number_of_nights,
       (check_out_date - check_in_date) > 0 AS date_order_ok
FROM hotel_stays
