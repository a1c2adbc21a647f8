-- Addresses failing against at least ten accounts, at least 80% of them tried at most three times.
WITH pairs AS (
    SELECT source_ip, target_user, count(*) AS n, min("timestamp") AS t0, max("timestamp") AS t1
    FROM auth_events WHERE action = 'Failed Login'
    GROUP BY source_ip, target_user
), per_ip AS (
    SELECT source_ip,
           sum(n) AS failed_attempts,
           count(*) FILTER (WHERE target_user IS NOT NULL) AS distinct_users,
           count(*) FILTER (WHERE target_user IS NOT NULL AND n <= 3) AS sprayed_users,
           min(t0) AS first_attempt,
           max(t1) AS last_attempt
    FROM pairs GROUP BY source_ip
)
SELECT * FROM per_ip
WHERE distinct_users >= 10 AND sprayed_users >= 0.8 * distinct_users
ORDER BY distinct_users DESC, source_ip
