-- Nulls in the required columns of every stored table.
SELECT 'agency_users' AS table_name, id AS row_key, 'not_null' AS rule, 'first_name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM agency_users WHERE first_name IS NULL
UNION ALL
SELECT 'agency_users' AS table_name, id AS row_key, 'not_null' AS rule, 'last_name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM agency_users WHERE last_name IS NULL
UNION ALL
SELECT 'agency_users' AS table_name, id AS row_key, 'not_null' AS rule, 'email' AS column_name, CAST(NULL AS VARCHAR) AS value FROM agency_users WHERE email IS NULL
UNION ALL
SELECT 'agency_users' AS table_name, id AS row_key, 'not_null' AS rule, 'password_hash' AS column_name, CAST(NULL AS VARCHAR) AS value FROM agency_users WHERE password_hash IS NULL
UNION ALL
SELECT 'agency_users' AS table_name, id AS row_key, 'not_null' AS rule, 'role' AS column_name, CAST(NULL AS VARCHAR) AS value FROM agency_users WHERE role IS NULL
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'not_null' AS rule, 'name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM client_accounts WHERE name IS NULL
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'not_null' AS rule, 'client_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM traveler_profiles WHERE client_id IS NULL
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'not_null' AS rule, 'first_name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM traveler_profiles WHERE first_name IS NULL
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'not_null' AS rule, 'last_name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM traveler_profiles WHERE last_name IS NULL
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'not_null' AS rule, 'departure_date' AS column_name, CAST(NULL AS VARCHAR) AS value FROM air_tickets WHERE departure_date IS NULL
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'not_null' AS rule, 'client_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM air_tickets WHERE client_id IS NULL
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'not_null' AS rule, 'traveler_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM air_tickets WHERE traveler_id IS NULL
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'not_null' AS rule, 'client_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM hotel_stays WHERE client_id IS NULL
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'not_null' AS rule, 'traveler_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM hotel_stays WHERE traveler_id IS NULL
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'not_null' AS rule, 'hotel_name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM hotel_stays WHERE hotel_name IS NULL
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'not_null' AS rule, 'check_in_date' AS column_name, CAST(NULL AS VARCHAR) AS value FROM hotel_stays WHERE check_in_date IS NULL
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'not_null' AS rule, 'check_out_date' AS column_name, CAST(NULL AS VARCHAR) AS value FROM hotel_stays WHERE check_out_date IS NULL
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'not_null' AS rule, 'date' AS column_name, CAST(NULL AS VARCHAR) AS value FROM chauffeur_rides WHERE date IS NULL
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'not_null' AS rule, 'client_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM chauffeur_rides WHERE client_id IS NULL
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'not_null' AS rule, 'primary_traveler_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM chauffeur_rides WHERE primary_traveler_id IS NULL
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'not_null' AS rule, 'client_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM airline_credits WHERE client_id IS NULL
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'not_null' AS rule, 'traveler_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM airline_credits WHERE traveler_id IS NULL
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'not_null' AS rule, 'airline' AS column_name, CAST(NULL AS VARCHAR) AS value FROM airline_credits WHERE airline IS NULL
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'not_null' AS rule, 'amount' AS column_name, CAST(NULL AS VARCHAR) AS value FROM airline_credits WHERE amount IS NULL
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'not_null' AS rule, 'client_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM client_invoices WHERE client_id IS NULL
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'not_null' AS rule, 'invoice_number' AS column_name, CAST(NULL AS VARCHAR) AS value FROM client_invoices WHERE invoice_number IS NULL
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'not_null' AS rule, 'invoice_date' AS column_name, CAST(NULL AS VARCHAR) AS value FROM client_invoices WHERE invoice_date IS NULL
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'not_null' AS rule, 'total_amount' AS column_name, CAST(NULL AS VARCHAR) AS value FROM client_invoices WHERE total_amount IS NULL
