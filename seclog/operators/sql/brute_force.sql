-- Addresses with more than five failed logins: count, span and sorted distinct users.
SELECT source_ip,
       count(*) AS failed_attempts,
       min("timestamp") AS attack_start,
       max("timestamp") AS attack_end,
       string_agg(DISTINCT target_user, ',' ORDER BY target_user) AS targeted_users
FROM auth_events
WHERE action = 'Failed Login'
GROUP BY source_ip
HAVING count(*) > 5
ORDER BY failed_attempts DESC, source_ip
