-- Each record's distinct log entries numbered by timestamp then log_id.
WITH e AS (SELECT DISTINCT ON (log_id) * FROM change_log)
SELECT table_name, record_id,
       CAST(row_number() OVER (PARTITION BY table_name, record_id ORDER BY timestamp, log_id) AS INTEGER) AS seq,
       log_id, upper(action) AS action, user_id, timestamp, changed_fields
FROM e
