-- Traversal requests in the dashboard's renamed shape, without bytes.
WITH folded AS (
    SELECT *, translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS u
    FROM web_requests
)
SELECT ip AS attacker_ip, "timestamp", method, url AS requested_path, status AS http_status
FROM folded
WHERE contains(u, '..') OR contains(u, '/etc/') OR contains(u, '/win.ini') OR contains(u, 'boot.ini')
ORDER BY "timestamp", attacker_ip, method, requested_path, http_status
