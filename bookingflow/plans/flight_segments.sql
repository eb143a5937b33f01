-- One row per flight segment with any field filled.
SELECT * FROM (
    SELECT air_id, 1 AS segment, departure_date, segment1_airline AS airline, segment1_flight_number AS flight_number,
           segment1_departure_city AS departure_city, segment1_departure_time AS departure_time,
           segment1_arrival_city AS arrival_city, segment1_arrival_time AS arrival_time FROM air_tickets
    UNION ALL SELECT air_id, 2, departure_date, segment2_airline, segment2_flight_number, segment2_departure_city,
           segment2_departure_time, segment2_arrival_city, segment2_arrival_time FROM air_tickets
    UNION ALL SELECT air_id, 3, departure_date, segment3_airline, segment3_flight_number, segment3_departure_city,
           segment3_departure_time, segment3_arrival_city, segment3_arrival_time FROM air_tickets
    UNION ALL SELECT air_id, 4, departure_date, segment4_airline, segment4_flight_number, segment4_departure_city,
           segment4_departure_time, segment4_arrival_city, segment4_arrival_time FROM air_tickets
) s
WHERE coalesce(airline, flight_number, departure_city, departure_time, arrival_city, arrival_time) IS NOT NULL
