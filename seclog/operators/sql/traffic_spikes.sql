-- The five busiest clock hours; the earlier hour wins a tie.
SELECT date_trunc('hour', "timestamp") AS hour_bucket,
       count(*) AS request_count,
       count(DISTINCT ip) AS unique_ips,
       count(*) FILTER (WHERE status >= 400) AS error_count
FROM web_requests
GROUP BY 1
ORDER BY request_count DESC, hour_bucket
LIMIT 5
