-- Addresses that brute-forced SSH and also sent traversal requests.
WITH ssh AS (
    SELECT source_ip AS ip, count(*) AS failed_attempts, min("timestamp") AS s0, max("timestamp") AS s1
    FROM auth_events WHERE action = 'Failed Login'
    GROUP BY source_ip HAVING count(*) > 5
), probes AS (
    SELECT ip, count(*) AS traversal_requests, min("timestamp") AS p0, max("timestamp") AS p1
    FROM (SELECT *, translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS u
          FROM web_requests)
    WHERE contains(u, '..') OR contains(u, '/etc/') OR contains(u, '/win.ini') OR contains(u, 'boot.ini')
    GROUP BY ip
)
SELECT ip, failed_attempts, traversal_requests, least(s0, p0) AS first_seen, greatest(s1, p1) AS last_seen
FROM ssh JOIN probes USING (ip)
