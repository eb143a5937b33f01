-- References to clients, travelers and users that do not exist.
SELECT 'client_accounts' AS table_name, cid AS row_key, 'foreign_key' AS rule, 'client_enrolled_by' AS column_name, CAST(client_enrolled_by AS VARCHAR) AS value FROM client_accounts WHERE client_enrolled_by IS NOT NULL AND client_enrolled_by NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'foreign_key' AS rule, 'lead_agent_1' AS column_name, CAST(lead_agent_1 AS VARCHAR) AS value FROM client_accounts WHERE lead_agent_1 IS NOT NULL AND lead_agent_1 NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'foreign_key' AS rule, 'lead_agent_2' AS column_name, CAST(lead_agent_2 AS VARCHAR) AS value FROM client_accounts WHERE lead_agent_2 IS NOT NULL AND lead_agent_2 NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'foreign_key' AS rule, 'assigned_agent_1' AS column_name, CAST(assigned_agent_1 AS VARCHAR) AS value FROM client_accounts WHERE assigned_agent_1 IS NOT NULL AND assigned_agent_1 NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'foreign_key' AS rule, 'assigned_agent_2' AS column_name, CAST(assigned_agent_2 AS VARCHAR) AS value FROM client_accounts WHERE assigned_agent_2 IS NOT NULL AND assigned_agent_2 NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'foreign_key' AS rule, 'coordinator_1' AS column_name, CAST(coordinator_1 AS VARCHAR) AS value FROM client_accounts WHERE coordinator_1 IS NOT NULL AND coordinator_1 NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'client_accounts' AS table_name, cid AS row_key, 'foreign_key' AS rule, 'finance_1' AS column_name, CAST(finance_1 AS VARCHAR) AS value FROM client_accounts WHERE finance_1 IS NOT NULL AND finance_1 NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'foreign_key' AS rule, 'client_id' AS column_name, CAST(client_id AS VARCHAR) AS value FROM traveler_profiles WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT cid FROM client_accounts WHERE cid IS NOT NULL)
UNION ALL
SELECT 'traveler_profiles' AS table_name, traveler_id AS row_key, 'foreign_key' AS rule, 'documented_by' AS column_name, CAST(documented_by AS VARCHAR) AS value FROM traveler_profiles WHERE documented_by IS NOT NULL AND documented_by NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'foreign_key' AS rule, 'client_id' AS column_name, CAST(client_id AS VARCHAR) AS value FROM air_tickets WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT cid FROM client_accounts WHERE cid IS NOT NULL)
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'foreign_key' AS rule, 'traveler_id' AS column_name, CAST(traveler_id AS VARCHAR) AS value FROM air_tickets WHERE traveler_id IS NOT NULL AND traveler_id NOT IN (SELECT traveler_id FROM traveler_profiles WHERE traveler_id IS NOT NULL)
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'foreign_key' AS rule, 'agent_id' AS column_name, CAST(agent_id AS VARCHAR) AS value FROM air_tickets WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'foreign_key' AS rule, 'booked_by' AS column_name, CAST(booked_by AS VARCHAR) AS value FROM air_tickets WHERE booked_by IS NOT NULL AND booked_by NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'air_tickets' AS table_name, air_id AS row_key, 'foreign_key' AS rule, 'inputted_by' AS column_name, CAST(inputted_by AS VARCHAR) AS value FROM air_tickets WHERE inputted_by IS NOT NULL AND inputted_by NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'foreign_key' AS rule, 'client_id' AS column_name, CAST(client_id AS VARCHAR) AS value FROM hotel_stays WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT cid FROM client_accounts WHERE cid IS NOT NULL)
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'foreign_key' AS rule, 'traveler_id' AS column_name, CAST(traveler_id AS VARCHAR) AS value FROM hotel_stays WHERE traveler_id IS NOT NULL AND traveler_id NOT IN (SELECT traveler_id FROM traveler_profiles WHERE traveler_id IS NOT NULL)
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'foreign_key' AS rule, 'agent_id' AS column_name, CAST(agent_id AS VARCHAR) AS value FROM hotel_stays WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'hotel_stays' AS table_name, hotel_id AS row_key, 'foreign_key' AS rule, 'booked_by' AS column_name, CAST(booked_by AS VARCHAR) AS value FROM hotel_stays WHERE booked_by IS NOT NULL AND booked_by NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'foreign_key' AS rule, 'client_id' AS column_name, CAST(client_id AS VARCHAR) AS value FROM chauffeur_rides WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT cid FROM client_accounts WHERE cid IS NOT NULL)
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'foreign_key' AS rule, 'primary_traveler_id' AS column_name, CAST(primary_traveler_id AS VARCHAR) AS value FROM chauffeur_rides WHERE primary_traveler_id IS NOT NULL AND primary_traveler_id NOT IN (SELECT traveler_id FROM traveler_profiles WHERE traveler_id IS NOT NULL)
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'foreign_key' AS rule, 'agent_id' AS column_name, CAST(agent_id AS VARCHAR) AS value FROM chauffeur_rides WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'chauffeur_rides' AS table_name, chauffeur_id AS row_key, 'foreign_key' AS rule, 'booked_by' AS column_name, CAST(booked_by AS VARCHAR) AS value FROM chauffeur_rides WHERE booked_by IS NOT NULL AND booked_by NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'foreign_key' AS rule, 'client_id' AS column_name, CAST(client_id AS VARCHAR) AS value FROM airline_credits WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT cid FROM client_accounts WHERE cid IS NOT NULL)
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'foreign_key' AS rule, 'traveler_id' AS column_name, CAST(traveler_id AS VARCHAR) AS value FROM airline_credits WHERE traveler_id IS NOT NULL AND traveler_id NOT IN (SELECT traveler_id FROM traveler_profiles WHERE traveler_id IS NOT NULL)
UNION ALL
SELECT 'airline_credits' AS table_name, credit_id AS row_key, 'foreign_key' AS rule, 'agent_id' AS column_name, CAST(agent_id AS VARCHAR) AS value FROM airline_credits WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'foreign_key' AS rule, 'client_id' AS column_name, CAST(client_id AS VARCHAR) AS value FROM client_invoices WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT cid FROM client_accounts WHERE cid IS NOT NULL)
UNION ALL
SELECT 'client_invoices' AS table_name, invoice_id AS row_key, 'foreign_key' AS rule, 'agent_id' AS column_name, CAST(agent_id AS VARCHAR) AS value FROM client_invoices WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT id FROM agency_users WHERE id IS NOT NULL)
