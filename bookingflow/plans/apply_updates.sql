-- Logged client updates merged into the client table.
WITH e AS (SELECT DISTINCT ON (log_id) * FROM change_log),
u AS (
    SELECT record_id AS cid, timestamp, log_id, new_values FROM e
    WHERE table_name = 'clients' AND upper(action) = 'UPDATE' AND json_valid(new_values)
      AND json_type(new_values) = 'OBJECT'
),
f AS (
    SELECT cid, timestamp, log_id, k AS field, json_extract_string(new_values, '$."' || k || '"') AS value
    FROM (SELECT *, unnest(json_keys(new_values)) AS k FROM u)
    WHERE k IN ('status', 'primary_email', 'lead_agent_1', 'net_terms', 'internal_notes')
),
w AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cid, field ORDER BY timestamp DESC, log_id DESC) AS rn FROM f)
    WHERE rn = 1
),
p AS (
    SELECT cid, max(timestamp) AS last_change,
           bool_or(field = 'status') AS h1, max(value) FILTER (WHERE field = 'status') AS v1,
           bool_or(field = 'primary_email') AS h2, max(value) FILTER (WHERE field = 'primary_email') AS v2,
           bool_or(field = 'lead_agent_1') AS h3, max(value) FILTER (WHERE field = 'lead_agent_1') AS v3,
           bool_or(field = 'net_terms') AS h4, max(value) FILTER (WHERE field = 'net_terms') AS v4,
           bool_or(field = 'internal_notes') AS h5, max(value) FILTER (WHERE field = 'internal_notes') AS v5
    FROM w GROUP BY cid
),
m AS (
    SELECT c.cid, c.status AS o1, c.primary_email AS o2, c.lead_agent_1 AS o3, c.net_terms AS o4, c.internal_notes AS o5,
           CASE WHEN p.h1 THEN p.v1 ELSE c.status END AS n1,
           CASE WHEN p.h2 THEN p.v2 ELSE c.primary_email END AS n2,
           CASE WHEN p.h3 THEN TRY_CAST(p.v3 AS BIGINT) ELSE c.lead_agent_1 END AS n3,
           CASE WHEN p.h4 THEN TRY_CAST(p.v4 AS INTEGER) ELSE c.net_terms END AS n4,
           CASE WHEN p.h5 THEN p.v5 ELSE c.internal_notes END AS n5,
           c.created_at, c.updated_at, p.last_change, p.cid IS NOT NULL AS has_changes
    FROM client_accounts c LEFT JOIN p ON p.cid = c.cid
)
SELECT cid, n1 AS status, n2 AS primary_email, n3 AS lead_agent_1, n4 AS net_terms, n5 AS internal_notes, created_at,
       CASE WHEN has_changes AND (n1 IS DISTINCT FROM o1 OR n2 IS DISTINCT FROM o2 OR n3 IS DISTINCT FROM o3
                                  OR n4 IS DISTINCT FROM o4 OR n5 IS DISTINCT FROM o5)
            THEN last_change ELSE updated_at END AS updated_at
FROM m
