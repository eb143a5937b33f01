-- Names held by two or more clients or travelers.
WITH n AS (
    SELECT 'client' AS entity, name, cid AS id, NULL::BIGINT AS client_id FROM client_accounts
    UNION ALL
    SELECT 'traveler', upper(last_name) || '/' || upper(first_name) || coalesce(' ' || upper(middle_name), ''),
           traveler_id, client_id FROM traveler_profiles
)
SELECT entity, name, count(DISTINCT id) AS candidates, max(id) AS resolved_id, list_sort(list(DISTINCT id)) AS ids,
       CAST(CASE WHEN entity = 'client' THEN 1 ELSE count(DISTINCT client_id) END AS BIGINT) AS clients_spanned
FROM n WHERE name IS NOT NULL
GROUP BY entity, name HAVING count(DISTINCT id) >= 2
