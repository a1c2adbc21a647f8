-- Event count, first and last time per address and action.
SELECT source_ip, action AS auth_result, count(*) AS event_count,
       min("timestamp") AS first_attempt, max("timestamp") AS last_attempt
FROM auth_events
GROUP BY source_ip, action
ORDER BY event_count DESC, source_ip, auth_result
