-- One row per filled loyalty slot of each traveler and per team role and airline program of each client.
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'air' AS program_group, 1 AS slot, ff1_airline AS label, ff1_number AS value FROM traveler_profiles WHERE ff1_airline IS NOT NULL OR ff1_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'air' AS program_group, 2 AS slot, ff2_airline AS label, ff2_number AS value FROM traveler_profiles WHERE ff2_airline IS NOT NULL OR ff2_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'air' AS program_group, 3 AS slot, ff3_airline AS label, ff3_number AS value FROM traveler_profiles WHERE ff3_airline IS NOT NULL OR ff3_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'air' AS program_group, 4 AS slot, ff4_airline AS label, ff4_number AS value FROM traveler_profiles WHERE ff4_airline IS NOT NULL OR ff4_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'air' AS program_group, 5 AS slot, ff5_airline AS label, ff5_number AS value FROM traveler_profiles WHERE ff5_airline IS NOT NULL OR ff5_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'air' AS program_group, 6 AS slot, ff6_airline AS label, ff6_number AS value FROM traveler_profiles WHERE ff6_airline IS NOT NULL OR ff6_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'air' AS program_group, 7 AS slot, ff7_airline AS label, ff7_number AS value FROM traveler_profiles WHERE ff7_airline IS NOT NULL OR ff7_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'air' AS program_group, 8 AS slot, ff8_airline AS label, ff8_number AS value FROM traveler_profiles WHERE ff8_airline IS NOT NULL OR ff8_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'air' AS program_group, 9 AS slot, ff9_airline AS label, ff9_number AS value FROM traveler_profiles WHERE ff9_airline IS NOT NULL OR ff9_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'hotel' AS program_group, 1 AS slot, hh1_brand AS label, hh1_number AS value FROM traveler_profiles WHERE hh1_brand IS NOT NULL OR hh1_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'hotel' AS program_group, 2 AS slot, hh2_brand AS label, hh2_number AS value FROM traveler_profiles WHERE hh2_brand IS NOT NULL OR hh2_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'hotel' AS program_group, 3 AS slot, hh3_brand AS label, hh3_number AS value FROM traveler_profiles WHERE hh3_brand IS NOT NULL OR hh3_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'hotel' AS program_group, 4 AS slot, hh4_brand AS label, hh4_number AS value FROM traveler_profiles WHERE hh4_brand IS NOT NULL OR hh4_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'hotel' AS program_group, 5 AS slot, hh5_brand AS label, hh5_number AS value FROM traveler_profiles WHERE hh5_brand IS NOT NULL OR hh5_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'hotel' AS program_group, 6 AS slot, hh6_brand AS label, hh6_number AS value FROM traveler_profiles WHERE hh6_brand IS NOT NULL OR hh6_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'hotel' AS program_group, 7 AS slot, hh7_brand AS label, hh7_number AS value FROM traveler_profiles WHERE hh7_brand IS NOT NULL OR hh7_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'rail' AS program_group, 1 AS slot, rail1_brand AS label, rail1_number AS value FROM traveler_profiles WHERE rail1_brand IS NOT NULL OR rail1_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'car' AS program_group, 1 AS slot, car1_brand AS label, car1_number AS value FROM traveler_profiles WHERE car1_brand IS NOT NULL OR car1_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'car' AS program_group, 2 AS slot, car2_brand AS label, car2_number AS value FROM traveler_profiles WHERE car2_brand IS NOT NULL OR car2_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'car' AS program_group, 3 AS slot, car3_brand AS label, car3_number AS value FROM traveler_profiles WHERE car3_brand IS NOT NULL OR car3_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'car' AS program_group, 4 AS slot, car4_brand AS label, car4_number AS value FROM traveler_profiles WHERE car4_brand IS NOT NULL OR car4_number IS NOT NULL
UNION ALL
SELECT 'traveler' AS owner, traveler_id AS owner_id, 'car' AS program_group, 5 AS slot, car5_brand AS label, car5_number AS value FROM traveler_profiles WHERE car5_brand IS NOT NULL OR car5_number IS NOT NULL
UNION ALL
SELECT 'client', cid, 'team', 1, 'lead_agent_1', CAST(lead_agent_1 AS VARCHAR) FROM client_accounts WHERE lead_agent_1 IS NOT NULL
UNION ALL
SELECT 'client', cid, 'team', 2, 'lead_agent_2', CAST(lead_agent_2 AS VARCHAR) FROM client_accounts WHERE lead_agent_2 IS NOT NULL
UNION ALL
SELECT 'client', cid, 'team', 3, 'assigned_agent_1', CAST(assigned_agent_1 AS VARCHAR) FROM client_accounts WHERE assigned_agent_1 IS NOT NULL
UNION ALL
SELECT 'client', cid, 'team', 4, 'assigned_agent_2', CAST(assigned_agent_2 AS VARCHAR) FROM client_accounts WHERE assigned_agent_2 IS NOT NULL
UNION ALL
SELECT 'client', cid, 'team', 5, 'coordinator_1', CAST(coordinator_1 AS VARCHAR) FROM client_accounts WHERE coordinator_1 IS NOT NULL
UNION ALL
SELECT 'client', cid, 'team', 6, 'finance_1', CAST(finance_1 AS VARCHAR) FROM client_accounts WHERE finance_1 IS NOT NULL
UNION ALL
SELECT 'client', cid, 'corporate_program', 1, 'american_airlines_business_extra', american_airlines_business_extra FROM client_accounts WHERE american_airlines_business_extra IS NOT NULL
UNION ALL
SELECT 'client', cid, 'corporate_program', 2, 'british_airways_on_business', british_airways_on_business FROM client_accounts WHERE british_airways_on_business IS NOT NULL
UNION ALL
SELECT 'client', cid, 'corporate_program', 3, 'delta_skybonus', delta_skybonus FROM client_accounts WHERE delta_skybonus IS NOT NULL
UNION ALL
SELECT 'client', cid, 'corporate_program', 4, 'lufthansa_partnerplusbenefit', lufthansa_partnerplusbenefit FROM client_accounts WHERE lufthansa_partnerplusbenefit IS NOT NULL
UNION ALL
SELECT 'client', cid, 'corporate_program', 5, 'qantas_business_rewards', qantas_business_rewards FROM client_accounts WHERE qantas_business_rewards IS NOT NULL
UNION ALL
SELECT 'client', cid, 'corporate_program', 6, 'united_perksplus', united_perksplus FROM client_accounts WHERE united_perksplus IS NOT NULL
