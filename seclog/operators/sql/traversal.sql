-- Stored requests whose URL holds a traversal marker, ASCII letters folded.
WITH folded AS (
    SELECT *, translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS u
    FROM web_requests
)
SELECT ip, "timestamp", method, url, status, bytes
FROM folded
WHERE contains(u, '..') OR contains(u, '/etc/') OR contains(u, '/win.ini') OR contains(u, 'boot.ini')
ORDER BY "timestamp", ip, method, url, status, bytes
