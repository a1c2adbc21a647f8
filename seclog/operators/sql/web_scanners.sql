-- Addresses refused on more than five distinct paths within one clock hour.
SELECT ip,
       date_trunc('hour', "timestamp") AS hour_bucket,
       count(DISTINCT split_part(url, '?', 1)) FILTER (WHERE status BETWEEN 400 AND 499) AS refused_paths,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS refused_requests,
       count(*) AS total_requests
FROM web_requests
GROUP BY ip, hour_bucket
HAVING refused_paths > 5
ORDER BY refused_paths DESC, ip, hour_bucket
