-- Values outside their enum domain, ignoring case, accents and trailing spaces.
SELECT 'agency_users' AS table_name, id AS row_key, 'enum' AS rule, 'role' AS column_name, CAST(role AS VARCHAR) AS value FROM agency_users WHERE role IS NOT NULL AND lower(strip_accents(rtrim(role))) NOT IN ('admin', 'agent', 'client', 'traveler')
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'enum' AS rule, 'type' AS column_name, CAST(type AS VARCHAR) AS value FROM client_accounts WHERE type IS NOT NULL AND lower(strip_accents(rtrim(type))) NOT IN ('band', 'artist', 'company', 'management', 'individual')
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'enum' AS rule, 'status' AS column_name, CAST(status AS VARCHAR) AS value FROM client_accounts WHERE status IS NOT NULL AND lower(strip_accents(rtrim(status))) NOT IN ('active', 'inactive', 'prospect', 'former')
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'enum' AS rule, 'credit_card_1_type' AS column_name, CAST(credit_card_1_type AS VARCHAR) AS value FROM client_accounts WHERE credit_card_1_type IS NOT NULL AND lower(strip_accents(rtrim(credit_card_1_type))) NOT IN ('visa', 'mastercard', 'amex', 'discover')
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'enum' AS rule, 'credit_card_2_type' AS column_name, CAST(credit_card_2_type AS VARCHAR) AS value FROM client_accounts WHERE credit_card_2_type IS NOT NULL AND lower(strip_accents(rtrim(credit_card_2_type))) NOT IN ('visa', 'mastercard', 'amex', 'discover')
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'enum' AS rule, 'gender' AS column_name, CAST(gender AS VARCHAR) AS value FROM traveler_profiles WHERE gender IS NOT NULL AND lower(strip_accents(rtrim(gender))) NOT IN ('m', 'f', 'other')
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'enum' AS rule, 'type_vip_management_crew' AS column_name, CAST(type_vip_management_crew AS VARCHAR) AS value FROM traveler_profiles WHERE type_vip_management_crew IS NOT NULL AND lower(strip_accents(rtrim(type_vip_management_crew))) NOT IN ('vip', 'management', 'crew', 'talent')
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'enum' AS rule, 'air_class_of_service' AS column_name, CAST(air_class_of_service AS VARCHAR) AS value FROM traveler_profiles WHERE air_class_of_service IS NOT NULL AND lower(strip_accents(rtrim(air_class_of_service))) NOT IN ('economy', 'premium economy', 'business', 'first')
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'enum' AS rule, 'booked_via' AS column_name, CAST(booked_via AS VARCHAR) AS value FROM air_tickets WHERE booked_via IS NOT NULL AND lower(strip_accents(rtrim(booked_via))) NOT IN ('sabre', 'online', 'phone', 'other')
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'enum' AS rule, 'class_of_service' AS column_name, CAST(class_of_service AS VARCHAR) AS value FROM air_tickets WHERE class_of_service IS NOT NULL AND lower(strip_accents(rtrim(class_of_service))) NOT IN ('y', 'm', 'b', 'f')
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'enum' AS rule, 'ticket_status' AS column_name, CAST(ticket_status AS VARCHAR) AS value FROM air_tickets WHERE ticket_status IS NOT NULL AND lower(strip_accents(rtrim(ticket_status))) NOT IN ('issued', 'voided', 'refunded', 'exchanged')
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'enum' AS rule, 'status' AS column_name, CAST(status AS VARCHAR) AS value FROM hotel_stays WHERE status IS NOT NULL AND lower(strip_accents(rtrim(status))) NOT IN ('confirmed', 'cancelled', 'no-show', 'completed')
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'enum' AS rule, 'booking_source' AS column_name, CAST(booking_source AS VARCHAR) AS value FROM hotel_stays WHERE booking_source IS NOT NULL AND lower(strip_accents(rtrim(booking_source))) NOT IN ('direct', 'gds', 'online', 'phone')
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'enum' AS rule, 'movement_type' AS column_name, CAST(movement_type AS VARCHAR) AS value FROM chauffeur_rides WHERE movement_type IS NOT NULL AND lower(strip_accents(rtrim(movement_type))) NOT IN ('airport transfer', 'rider directed', 'point to point', 'hourly')
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'enum' AS rule, 'vehicle_type' AS column_name, CAST(vehicle_type AS VARCHAR) AS value FROM chauffeur_rides WHERE vehicle_type IS NOT NULL AND lower(strip_accents(rtrim(vehicle_type))) NOT IN ('sedan', 'suv', 'van', 'sprinter', 'bus', 'limo')
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'enum' AS rule, 'status' AS column_name, CAST(status AS VARCHAR) AS value FROM chauffeur_rides WHERE status IS NOT NULL AND lower(strip_accents(rtrim(status))) NOT IN ('confirmed', 'cancelled', 'completed', 'no-show')
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'enum' AS rule, 'status' AS column_name, CAST(status AS VARCHAR) AS value FROM airline_credits WHERE status IS NOT NULL AND lower(strip_accents(rtrim(status))) NOT IN ('active', 'used', 'expired', 'cancelled')
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'enum' AS rule, 'status' AS column_name, CAST(status AS VARCHAR) AS value FROM client_invoices WHERE status IS NOT NULL AND lower(strip_accents(rtrim(status))) NOT IN ('draft', 'sent', 'paid', 'overdue', 'cancelled')
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'enum' AS rule, 'payment_method' AS column_name, CAST(payment_method AS VARCHAR) AS value FROM client_invoices WHERE payment_method IS NOT NULL AND lower(strip_accents(rtrim(payment_method))) NOT IN ('credit card', 'check', 'wire transfer', 'ach', 'other')
