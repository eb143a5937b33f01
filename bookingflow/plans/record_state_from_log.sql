-- Each record's latest distinct log entry, its entry count and whether it is deleted.
WITH e AS (SELECT DISTINCT ON (log_id) * FROM change_log),
r AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, record_id ORDER BY timestamp DESC, log_id DESC) AS rn,
           count(*) OVER (PARTITION BY table_name, record_id) AS n
    FROM e
)
SELECT table_name, record_id, log_id AS last_log_id, timestamp AS last_timestamp, upper(action) AS last_action,
       n AS entries, upper(action) = 'DELETE' AS is_deleted
FROM r WHERE rn = 1
