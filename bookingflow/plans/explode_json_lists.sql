-- One row per traveler on each ride: the primary one, flagged, and each id of the JSON list.
WITH r AS (
    SELECT chauffeur_id, primary_traveler_id,
           CASE WHEN json_valid(additional_travelers) AND json_type(additional_travelers) = 'ARRAY'
                THEN from_json(additional_travelers, '["VARCHAR"]') END AS items
    FROM chauffeur_rides
), ids AS (
    SELECT chauffeur_id, primary_traveler_id, primary_traveler_id AS traveler_id FROM r
    WHERE primary_traveler_id IS NOT NULL
    UNION ALL
    SELECT chauffeur_id, primary_traveler_id, CAST(x AS BIGINT)
    FROM (SELECT chauffeur_id, primary_traveler_id, unnest(items) AS x FROM r)
    WHERE regexp_full_match(x, '-?[0-9]+')
)
SELECT DISTINCT chauffeur_id, traveler_id, coalesce(traveler_id = primary_traveler_id, false) AS is_primary FROM ids
