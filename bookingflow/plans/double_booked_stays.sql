WITH counted AS (
    SELECT traveler_id, hotel_id, check_in_date AS i, check_out_date AS o
    FROM hotel_stays
    WHERE check_out_date > check_in_date AND coalesce(lower(rtrim(status)), '') NOT IN ('cancelled', 'no-show')
)
SELECT a.traveler_id, a.hotel_id AS hotel_id_1, b.hotel_id AS hotel_id_2, greatest(a.i, b.i) AS first_shared_night,
       least(a.o, b.o) - greatest(a.i, b.i) AS shared_nights
FROM counted a JOIN counted b ON a.traveler_id = b.traveler_id AND a.hotel_id < b.hotel_id AND a.i < b.o AND b.i < a.o
