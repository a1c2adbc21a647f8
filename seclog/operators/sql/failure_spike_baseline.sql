-- Hourly failed logins against the mean and population deviation of the 24 hours before.
WITH hourly AS (
    SELECT date_trunc('hour', "timestamp") AS h, count(*) AS n
    FROM auth_events WHERE action = 'Failed Login' GROUP BY 1
), span AS (
    SELECT range AS h FROM range((SELECT min(h) FROM hourly), (SELECT max(h) FROM hourly) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)
), filled AS (
    SELECT span.h, coalesce(hourly.n, 0) AS n FROM span LEFT JOIN hourly ON span.h = hourly.h
), stats AS (
    SELECT h, n,
           avg(n) OVER w AS baseline_mean,
           stddev_pop(n) OVER w AS baseline_std
    FROM filled
    WINDOW w AS (ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT s.h AS timestamp_hour, hourly.n AS failed_logins, baseline_mean, baseline_std,
       coalesce(baseline_mean IS NOT NULL AND hourly.n > baseline_mean + 3 * baseline_std, false) AS is_spike
FROM stats s JOIN hourly ON s.h = hourly.h
ORDER BY timestamp_hour
