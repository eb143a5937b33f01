-- Rows sharing a unique value with another row of the same table.
SELECT 'agency_users' AS table_name, id AS row_key, 'unique' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) OVER (PARTITION BY id) AS duplicates FROM agency_users WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) > 1
UNION ALL
SELECT 'agency_users' AS table_name, id AS row_key, 'unique' AS rule, 'email' AS column_name, CAST(email AS VARCHAR) AS value, count(*) OVER (PARTITION BY lower(strip_accents(rtrim(email)))) AS duplicates FROM agency_users WHERE email IS NOT NULL QUALIFY count(*) OVER (PARTITION BY lower(strip_accents(rtrim(email)))) > 1
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'unique' AS rule, 'cid' AS column_name, CAST(cid AS VARCHAR) AS value, count(*) OVER (PARTITION BY cid) AS duplicates FROM client_accounts WHERE cid IS NOT NULL QUALIFY count(*) OVER (PARTITION BY cid) > 1
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'unique' AS rule, 'traveler_id' AS column_name, CAST(traveler_id AS VARCHAR) AS value, count(*) OVER (PARTITION BY traveler_id) AS duplicates FROM traveler_profiles WHERE traveler_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY traveler_id) > 1
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'unique' AS rule, 'air_id' AS column_name, CAST(air_id AS VARCHAR) AS value, count(*) OVER (PARTITION BY air_id) AS duplicates FROM air_tickets WHERE air_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY air_id) > 1
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'unique' AS rule, 'hotel_id' AS column_name, CAST(hotel_id AS VARCHAR) AS value, count(*) OVER (PARTITION BY hotel_id) AS duplicates FROM hotel_stays WHERE hotel_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY hotel_id) > 1
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'unique' AS rule, 'chauffeur_id' AS column_name, CAST(chauffeur_id AS VARCHAR) AS value, count(*) OVER (PARTITION BY chauffeur_id) AS duplicates FROM chauffeur_rides WHERE chauffeur_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY chauffeur_id) > 1
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'unique' AS rule, 'credit_id' AS column_name, CAST(credit_id AS VARCHAR) AS value, count(*) OVER (PARTITION BY credit_id) AS duplicates FROM airline_credits WHERE credit_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY credit_id) > 1
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'unique' AS rule, 'invoice_id' AS column_name, CAST(invoice_id AS VARCHAR) AS value, count(*) OVER (PARTITION BY invoice_id) AS duplicates FROM client_invoices WHERE invoice_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY invoice_id) > 1
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'unique' AS rule, 'invoice_number' AS column_name, CAST(invoice_number AS VARCHAR) AS value, count(*) OVER (PARTITION BY lower(strip_accents(rtrim(invoice_number)))) AS duplicates FROM client_invoices WHERE invoice_number IS NOT NULL QUALIFY count(*) OVER (PARTITION BY lower(strip_accents(rtrim(invoice_number)))) > 1
