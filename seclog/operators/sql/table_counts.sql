-- Row counts of the stored web and auth tables.
SELECT 'web_logs' AS table_name, count(*) AS row_count FROM web_requests
UNION ALL
SELECT 'auth_logs', count(*) FROM auth_events
