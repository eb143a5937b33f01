-- Crew travelers whose last name starts with 'ko', ignoring case, accents and trailing spaces.
SELECT traveler_id, client_id, first_name, last_name, type_vip_management_crew
FROM traveler_profiles
WHERE lower(strip_accents(rtrim(type_vip_management_crew))) = 'crew'
  AND starts_with(lower(strip_accents(rtrim(last_name))), 'ko')
