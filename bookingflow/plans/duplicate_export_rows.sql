-- Export rows occurring two or more times, compared cell by cell as raw text.
SELECT 'traveler_export' AS export, MAP(['client_name', 'first_name', 'middle_name', 'last_name', 'date_of_birth', 'passport_1_number', 'traveler_type', 'gender', 'nationality', 'role', 'primary_email', 'alternate_email', 'emergency_contact_email', 'primary_phone', 'home_city', 'home_state', 'home_zip', 'home_country', 'passport_1_country', 'passport_1_issue_date', 'passport_1_expiration_date', 'air_class_of_service', 'seat_preference', 'meal_preference', 'ff1_airline', 'ff1_number', 'ff2_airline', 'ff2_number', 'hh1_brand', 'hh1_number', 'notes'], [client_name, first_name, middle_name, last_name, date_of_birth, passport_1_number, traveler_type, gender, nationality, role, primary_email, alternate_email, emergency_contact_email, primary_phone, home_city, home_state, home_zip, home_country, passport_1_country, passport_1_issue_date, passport_1_expiration_date, air_class_of_service, seat_preference, meal_preference, ff1_airline, ff1_number, ff2_airline, ff2_number, hh1_brand, hh1_number, notes]) AS row, copies FROM (SELECT client_name, first_name, middle_name, last_name, date_of_birth, passport_1_number, traveler_type, gender, nationality, role, primary_email, alternate_email, emergency_contact_email, primary_phone, home_city, home_state, home_zip, home_country, passport_1_country, passport_1_issue_date, passport_1_expiration_date, air_class_of_service, seat_preference, meal_preference, ff1_airline, ff1_number, ff2_airline, ff2_number, hh1_brand, hh1_number, notes, count(*) AS copies FROM traveler_export WHERE client_name IS NOT NULL OR first_name IS NOT NULL OR middle_name IS NOT NULL OR last_name IS NOT NULL OR date_of_birth IS NOT NULL OR passport_1_number IS NOT NULL OR traveler_type IS NOT NULL OR gender IS NOT NULL OR nationality IS NOT NULL OR role IS NOT NULL OR primary_email IS NOT NULL OR alternate_email IS NOT NULL OR emergency_contact_email IS NOT NULL OR primary_phone IS NOT NULL OR home_city IS NOT NULL OR home_state IS NOT NULL OR home_zip IS NOT NULL OR home_country IS NOT NULL OR passport_1_country IS NOT NULL OR passport_1_issue_date IS NOT NULL OR passport_1_expiration_date IS NOT NULL OR air_class_of_service IS NOT NULL OR seat_preference IS NOT NULL OR meal_preference IS NOT NULL OR ff1_airline IS NOT NULL OR ff1_number IS NOT NULL OR ff2_airline IS NOT NULL OR ff2_number IS NOT NULL OR hh1_brand IS NOT NULL OR hh1_number IS NOT NULL OR notes IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'air_export' AS export, MAP(['client_name', 'traveler_name', 'departure_date', 'airline_1', 'flight_number_1', 'departure_airport', 'arrival_airport', 'departure_time', 'arrival_time', 'confirmation_number', 'pnr', 'ticket_number', 'agent'], [client_name, traveler_name, departure_date, airline_1, flight_number_1, departure_airport, arrival_airport, departure_time, arrival_time, confirmation_number, pnr, ticket_number, agent]) AS row, copies FROM (SELECT client_name, traveler_name, departure_date, airline_1, flight_number_1, departure_airport, arrival_airport, departure_time, arrival_time, confirmation_number, pnr, ticket_number, agent, count(*) AS copies FROM air_export WHERE client_name IS NOT NULL OR traveler_name IS NOT NULL OR departure_date IS NOT NULL OR airline_1 IS NOT NULL OR flight_number_1 IS NOT NULL OR departure_airport IS NOT NULL OR arrival_airport IS NOT NULL OR departure_time IS NOT NULL OR arrival_time IS NOT NULL OR confirmation_number IS NOT NULL OR pnr IS NOT NULL OR ticket_number IS NOT NULL OR agent IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'other_export' AS export, MAP(['client_name', 'traveler_name', 'service_type', 'details', 'supplier', 'location', 'service_date', 'total_rate'], [client_name, traveler_name, service_type, details, supplier, location, service_date, total_rate]) AS row, copies FROM (SELECT client_name, traveler_name, service_type, details, supplier, location, service_date, total_rate, count(*) AS copies FROM other_export WHERE client_name IS NOT NULL OR traveler_name IS NOT NULL OR service_type IS NOT NULL OR details IS NOT NULL OR supplier IS NOT NULL OR location IS NOT NULL OR service_date IS NOT NULL OR total_rate IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
