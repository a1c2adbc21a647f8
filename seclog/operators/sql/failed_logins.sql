-- Stored auth events whose action is a failed login.
SELECT id, "timestamp", source_ip, action, target_user, message, event_date
FROM auth_events
WHERE action = 'Failed Login'
