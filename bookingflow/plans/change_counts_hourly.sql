-- Distinct log entries and users per UTC hour, table and action.
WITH e AS (SELECT DISTINCT ON (log_id) * FROM change_log)
SELECT date_trunc('hour', timestamp) AS hour_start, table_name, upper(action) AS action,
       count(*) AS entries, count(DISTINCT user_id) AS users
FROM e GROUP BY 1, 2, 3
