-- Routes over all segments ranked by count, ties kept, rank at most 20.
WITH s AS (
    SELECT segment1_departure_city AS dep, segment1_arrival_city AS arr FROM air_tickets
    UNION ALL SELECT segment2_departure_city, segment2_arrival_city FROM air_tickets
    UNION ALL SELECT segment3_departure_city, segment3_arrival_city FROM air_tickets
    UNION ALL SELECT segment4_departure_city, segment4_arrival_city FROM air_tickets
), r AS (
    SELECT dep AS departure_city, arr AS arrival_city, count(*) AS segments FROM s
    WHERE dep IS NOT NULL AND arr IS NOT NULL GROUP BY 1, 2
), k AS (SELECT *, CAST(rank() OVER (ORDER BY segments DESC) AS INTEGER) AS rank FROM r)
SELECT departure_city, arrival_city, segments, rank FROM k WHERE rank <= 20
