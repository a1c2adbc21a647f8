-- Requests, exact distinct addresses and error responses per clock hour.
SELECT date_trunc('hour', "timestamp") AS timestamp_hour,
       count(*) AS total_requests,
       count(DISTINCT ip) AS active_ips,
       count(*) FILTER (WHERE status >= 400) AS error_responses
FROM web_requests
GROUP BY 1
ORDER BY 1
