-- The first-loaded row of each group of stored auth rows with equal content.
SELECT id, "timestamp", source_ip, action, target_user, message, event_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY "timestamp", source_ip, action, target_user, message ORDER BY id) AS rn
    FROM auth_events
)
WHERE rn = 1
