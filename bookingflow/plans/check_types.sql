-- Over-long text, invalid clock times and invalid JSON.
SELECT 'agency_users' AS table_name, id AS row_key, 'length' AS rule, 'first_name' AS column_name, CAST(first_name AS VARCHAR) AS value FROM agency_users WHERE length(first_name) > 100
UNION ALL
SELECT 'agency_users' AS table_name, id AS row_key, 'length' AS rule, 'middle_name' AS column_name, CAST(middle_name AS VARCHAR) AS value FROM agency_users WHERE length(middle_name) > 100
UNION ALL
SELECT 'agency_users' AS table_name, id AS row_key, 'length' AS rule, 'last_name' AS column_name, CAST(last_name AS VARCHAR) AS value FROM agency_users WHERE length(last_name) > 100
UNION ALL
SELECT 'agency_users' AS table_name, id AS row_key, 'length' AS rule, 'email' AS column_name, CAST(email AS VARCHAR) AS value FROM agency_users WHERE length(email) > 255
UNION ALL
SELECT 'agency_users' AS table_name, id AS row_key, 'length' AS rule, 'password_hash' AS column_name, CAST(password_hash AS VARCHAR) AS value FROM agency_users WHERE length(password_hash) > 255
UNION ALL
SELECT 'agency_users' AS table_name, id AS row_key, 'length' AS rule, 'primary_phone' AS column_name, CAST(primary_phone AS VARCHAR) AS value FROM agency_users WHERE length(primary_phone) > 20
UNION ALL
SELECT 'agency_users' AS table_name, id AS row_key, 'json' AS rule, 'clients_access_to' AS column_name, CAST(clients_access_to AS VARCHAR) AS value FROM agency_users WHERE clients_access_to IS NOT NULL AND NOT json_valid(clients_access_to)
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'name' AS column_name, CAST(name AS VARCHAR) AS value FROM client_accounts WHERE length(name) > 255
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'company_country' AS column_name, CAST(company_country AS VARCHAR) AS value FROM client_accounts WHERE length(company_country) > 100
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'company_city' AS column_name, CAST(company_city AS VARCHAR) AS value FROM client_accounts WHERE length(company_city) > 100
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'tax_id_ein' AS column_name, CAST(tax_id_ein AS VARCHAR) AS value FROM client_accounts WHERE length(tax_id_ein) > 50
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'primary_contact' AS column_name, CAST(primary_contact AS VARCHAR) AS value FROM client_accounts WHERE length(primary_contact) > 255
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'primary_email' AS column_name, CAST(primary_email AS VARCHAR) AS value FROM client_accounts WHERE length(primary_email) > 255
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'primary_phone' AS column_name, CAST(primary_phone AS VARCHAR) AS value FROM client_accounts WHERE length(primary_phone) > 20
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'credit_card_1_number' AS column_name, CAST(NULL AS VARCHAR) AS value FROM client_accounts WHERE length(credit_card_1_number) > 255
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'credit_card_1_expiration' AS column_name, CAST(credit_card_1_expiration AS VARCHAR) AS value FROM client_accounts WHERE length(credit_card_1_expiration) > 10
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'credit_card_1_security_code' AS column_name, CAST(NULL AS VARCHAR) AS value FROM client_accounts WHERE length(credit_card_1_security_code) > 10
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'credit_card_2_number' AS column_name, CAST(NULL AS VARCHAR) AS value FROM client_accounts WHERE length(credit_card_2_number) > 255
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'american_airlines_business_extra' AS column_name, CAST(american_airlines_business_extra AS VARCHAR) AS value FROM client_accounts WHERE length(american_airlines_business_extra) > 100
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'british_airways_on_business' AS column_name, CAST(british_airways_on_business AS VARCHAR) AS value FROM client_accounts WHERE length(british_airways_on_business) > 100
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'delta_skybonus' AS column_name, CAST(delta_skybonus AS VARCHAR) AS value FROM client_accounts WHERE length(delta_skybonus) > 100
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'lufthansa_partnerplusbenefit' AS column_name, CAST(lufthansa_partnerplusbenefit AS VARCHAR) AS value FROM client_accounts WHERE length(lufthansa_partnerplusbenefit) > 100
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'qantas_business_rewards' AS column_name, CAST(qantas_business_rewards AS VARCHAR) AS value FROM client_accounts WHERE length(qantas_business_rewards) > 100
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'length' AS rule, 'united_perksplus' AS column_name, CAST(united_perksplus AS VARCHAR) AS value FROM client_accounts WHERE length(united_perksplus) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'first_name' AS column_name, CAST(first_name AS VARCHAR) AS value FROM traveler_profiles WHERE length(first_name) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'middle_name' AS column_name, CAST(middle_name AS VARCHAR) AS value FROM traveler_profiles WHERE length(middle_name) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'last_name' AS column_name, CAST(last_name AS VARCHAR) AS value FROM traveler_profiles WHERE length(last_name) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'nationality' AS column_name, CAST(nationality AS VARCHAR) AS value FROM traveler_profiles WHERE length(nationality) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'role' AS column_name, CAST(role AS VARCHAR) AS value FROM traveler_profiles WHERE length(role) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'primary_email' AS column_name, CAST(primary_email AS VARCHAR) AS value FROM traveler_profiles WHERE length(primary_email) > 255
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'primary_phone' AS column_name, CAST(primary_phone AS VARCHAR) AS value FROM traveler_profiles WHERE length(primary_phone) > 20
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'home_city' AS column_name, CAST(home_city AS VARCHAR) AS value FROM traveler_profiles WHERE length(home_city) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'home_country' AS column_name, CAST(home_country AS VARCHAR) AS value FROM traveler_profiles WHERE length(home_country) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'passport_1_number' AS column_name, CAST(passport_1_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(passport_1_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'passport_1_country' AS column_name, CAST(passport_1_country AS VARCHAR) AS value FROM traveler_profiles WHERE length(passport_1_country) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'passport_2_number' AS column_name, CAST(passport_2_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(passport_2_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'passport_2_country' AS column_name, CAST(passport_2_country AS VARCHAR) AS value FROM traveler_profiles WHERE length(passport_2_country) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'seat_preference' AS column_name, CAST(seat_preference AS VARCHAR) AS value FROM traveler_profiles WHERE length(seat_preference) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'meal_preference' AS column_name, CAST(meal_preference AS VARCHAR) AS value FROM traveler_profiles WHERE length(meal_preference) > 100
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff1_airline' AS column_name, CAST(ff1_airline AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff1_airline) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff1_number' AS column_name, CAST(ff1_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff1_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff2_airline' AS column_name, CAST(ff2_airline AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff2_airline) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff2_number' AS column_name, CAST(ff2_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff2_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff3_airline' AS column_name, CAST(ff3_airline AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff3_airline) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff3_number' AS column_name, CAST(ff3_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff3_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff4_airline' AS column_name, CAST(ff4_airline AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff4_airline) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff4_number' AS column_name, CAST(ff4_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff4_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff5_airline' AS column_name, CAST(ff5_airline AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff5_airline) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff5_number' AS column_name, CAST(ff5_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff5_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff6_airline' AS column_name, CAST(ff6_airline AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff6_airline) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff6_number' AS column_name, CAST(ff6_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff6_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff7_airline' AS column_name, CAST(ff7_airline AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff7_airline) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff7_number' AS column_name, CAST(ff7_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff7_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff8_airline' AS column_name, CAST(ff8_airline AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff8_airline) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff8_number' AS column_name, CAST(ff8_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff8_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff9_airline' AS column_name, CAST(ff9_airline AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff9_airline) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'ff9_number' AS column_name, CAST(ff9_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(ff9_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh1_brand' AS column_name, CAST(hh1_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh1_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh1_number' AS column_name, CAST(hh1_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh1_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh2_brand' AS column_name, CAST(hh2_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh2_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh2_number' AS column_name, CAST(hh2_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh2_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh3_brand' AS column_name, CAST(hh3_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh3_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh3_number' AS column_name, CAST(hh3_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh3_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh4_brand' AS column_name, CAST(hh4_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh4_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh4_number' AS column_name, CAST(hh4_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh4_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh5_brand' AS column_name, CAST(hh5_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh5_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh5_number' AS column_name, CAST(hh5_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh5_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh6_brand' AS column_name, CAST(hh6_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh6_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh6_number' AS column_name, CAST(hh6_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh6_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh7_brand' AS column_name, CAST(hh7_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh7_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'hh7_number' AS column_name, CAST(hh7_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(hh7_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'rail1_brand' AS column_name, CAST(rail1_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(rail1_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'rail1_number' AS column_name, CAST(rail1_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(rail1_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'car1_brand' AS column_name, CAST(car1_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(car1_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'car1_number' AS column_name, CAST(car1_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(car1_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'car2_brand' AS column_name, CAST(car2_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(car2_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'car2_number' AS column_name, CAST(car2_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(car2_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'car3_brand' AS column_name, CAST(car3_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(car3_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'car3_number' AS column_name, CAST(car3_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(car3_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'car4_brand' AS column_name, CAST(car4_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(car4_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'car4_number' AS column_name, CAST(car4_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(car4_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'car5_brand' AS column_name, CAST(car5_brand AS VARCHAR) AS value FROM traveler_profiles WHERE length(car5_brand) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'car5_number' AS column_name, CAST(car5_number AS VARCHAR) AS value FROM traveler_profiles WHERE length(car5_number) > 50
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'length' AS rule, 'global_entry_tsa_pre_nexus' AS column_name, CAST(global_entry_tsa_pre_nexus AS VARCHAR) AS value FROM traveler_profiles WHERE length(global_entry_tsa_pre_nexus) > 100
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment1_airline' AS column_name, CAST(segment1_airline AS VARCHAR) AS value FROM air_tickets WHERE length(segment1_airline) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment1_flight_number' AS column_name, CAST(segment1_flight_number AS VARCHAR) AS value FROM air_tickets WHERE length(segment1_flight_number) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment1_departure_city' AS column_name, CAST(segment1_departure_city AS VARCHAR) AS value FROM air_tickets WHERE length(segment1_departure_city) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'time' AS rule, 'segment1_departure_time' AS column_name, CAST(segment1_departure_time AS VARCHAR) AS value FROM air_tickets WHERE segment1_departure_time IS NOT NULL AND NOT regexp_full_match(segment1_departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment1_arrival_city' AS column_name, CAST(segment1_arrival_city AS VARCHAR) AS value FROM air_tickets WHERE length(segment1_arrival_city) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'time' AS rule, 'segment1_arrival_time' AS column_name, CAST(segment1_arrival_time AS VARCHAR) AS value FROM air_tickets WHERE segment1_arrival_time IS NOT NULL AND NOT regexp_full_match(segment1_arrival_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment2_airline' AS column_name, CAST(segment2_airline AS VARCHAR) AS value FROM air_tickets WHERE length(segment2_airline) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment2_flight_number' AS column_name, CAST(segment2_flight_number AS VARCHAR) AS value FROM air_tickets WHERE length(segment2_flight_number) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment2_departure_city' AS column_name, CAST(segment2_departure_city AS VARCHAR) AS value FROM air_tickets WHERE length(segment2_departure_city) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'time' AS rule, 'segment2_departure_time' AS column_name, CAST(segment2_departure_time AS VARCHAR) AS value FROM air_tickets WHERE segment2_departure_time IS NOT NULL AND NOT regexp_full_match(segment2_departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment2_arrival_city' AS column_name, CAST(segment2_arrival_city AS VARCHAR) AS value FROM air_tickets WHERE length(segment2_arrival_city) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'time' AS rule, 'segment2_arrival_time' AS column_name, CAST(segment2_arrival_time AS VARCHAR) AS value FROM air_tickets WHERE segment2_arrival_time IS NOT NULL AND NOT regexp_full_match(segment2_arrival_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment3_airline' AS column_name, CAST(segment3_airline AS VARCHAR) AS value FROM air_tickets WHERE length(segment3_airline) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment3_flight_number' AS column_name, CAST(segment3_flight_number AS VARCHAR) AS value FROM air_tickets WHERE length(segment3_flight_number) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment3_departure_city' AS column_name, CAST(segment3_departure_city AS VARCHAR) AS value FROM air_tickets WHERE length(segment3_departure_city) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'time' AS rule, 'segment3_departure_time' AS column_name, CAST(segment3_departure_time AS VARCHAR) AS value FROM air_tickets WHERE segment3_departure_time IS NOT NULL AND NOT regexp_full_match(segment3_departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment3_arrival_city' AS column_name, CAST(segment3_arrival_city AS VARCHAR) AS value FROM air_tickets WHERE length(segment3_arrival_city) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'time' AS rule, 'segment3_arrival_time' AS column_name, CAST(segment3_arrival_time AS VARCHAR) AS value FROM air_tickets WHERE segment3_arrival_time IS NOT NULL AND NOT regexp_full_match(segment3_arrival_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment4_airline' AS column_name, CAST(segment4_airline AS VARCHAR) AS value FROM air_tickets WHERE length(segment4_airline) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment4_flight_number' AS column_name, CAST(segment4_flight_number AS VARCHAR) AS value FROM air_tickets WHERE length(segment4_flight_number) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment4_departure_city' AS column_name, CAST(segment4_departure_city AS VARCHAR) AS value FROM air_tickets WHERE length(segment4_departure_city) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'time' AS rule, 'segment4_departure_time' AS column_name, CAST(segment4_departure_time AS VARCHAR) AS value FROM air_tickets WHERE segment4_departure_time IS NOT NULL AND NOT regexp_full_match(segment4_departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'segment4_arrival_city' AS column_name, CAST(segment4_arrival_city AS VARCHAR) AS value FROM air_tickets WHERE length(segment4_arrival_city) > 10
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'time' AS rule, 'segment4_arrival_time' AS column_name, CAST(segment4_arrival_time AS VARCHAR) AS value FROM air_tickets WHERE segment4_arrival_time IS NOT NULL AND NOT regexp_full_match(segment4_arrival_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'airline_confirmation' AS column_name, CAST(airline_confirmation AS VARCHAR) AS value FROM air_tickets WHERE length(airline_confirmation) > 50
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'gds_pnr' AS column_name, CAST(gds_pnr AS VARCHAR) AS value FROM air_tickets WHERE length(gds_pnr) > 20
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'length' AS rule, 'ticket_number' AS column_name, CAST(ticket_number AS VARCHAR) AS value FROM air_tickets WHERE length(ticket_number) > 50
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'length' AS rule, 'hotel_name' AS column_name, CAST(hotel_name AS VARCHAR) AS value FROM hotel_stays WHERE length(hotel_name) > 255
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'length' AS rule, 'hotel_chain' AS column_name, CAST(hotel_chain AS VARCHAR) AS value FROM hotel_stays WHERE length(hotel_chain) > 100
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'length' AS rule, 'room_type' AS column_name, CAST(room_type AS VARCHAR) AS value FROM hotel_stays WHERE length(room_type) > 100
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'length' AS rule, 'currency' AS column_name, CAST(currency AS VARCHAR) AS value FROM hotel_stays WHERE length(currency) > 10
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'length' AS rule, 'confirmation_number' AS column_name, CAST(confirmation_number AS VARCHAR) AS value FROM hotel_stays WHERE length(confirmation_number) > 50
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'length' AS rule, 'loyalty_program' AS column_name, CAST(loyalty_program AS VARCHAR) AS value FROM hotel_stays WHERE length(loyalty_program) > 100
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'length' AS rule, 'gds_pnr' AS column_name, CAST(gds_pnr AS VARCHAR) AS value FROM hotel_stays WHERE length(gds_pnr) > 20
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'json' AS rule, 'additional_travelers' AS column_name, CAST(additional_travelers AS VARCHAR) AS value FROM chauffeur_rides WHERE additional_travelers IS NOT NULL AND NOT json_valid(additional_travelers)
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'length' AS rule, 'vendor' AS column_name, CAST(vendor AS VARCHAR) AS value FROM chauffeur_rides WHERE length(vendor) > 255
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'time' AS rule, 'pickup_time' AS column_name, CAST(pickup_time AS VARCHAR) AS value FROM chauffeur_rides WHERE pickup_time IS NOT NULL AND NOT regexp_full_match(pickup_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'length' AS rule, 'confirmation_number' AS column_name, CAST(confirmation_number AS VARCHAR) AS value FROM chauffeur_rides WHERE length(confirmation_number) > 50
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'length' AS rule, 'airline' AS column_name, CAST(airline AS VARCHAR) AS value FROM airline_credits WHERE length(airline) > 50
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'length' AS rule, 'currency' AS column_name, CAST(currency AS VARCHAR) AS value FROM airline_credits WHERE length(currency) > 10
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'length' AS rule, 'mco_ticket_number' AS column_name, CAST(mco_ticket_number AS VARCHAR) AS value FROM airline_credits WHERE length(mco_ticket_number) > 50
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'length' AS rule, 'invoice_number' AS column_name, CAST(invoice_number AS VARCHAR) AS value FROM client_invoices WHERE length(invoice_number) > 50
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'length' AS rule, 'currency' AS column_name, CAST(currency AS VARCHAR) AS value FROM client_invoices WHERE length(currency) > 10
