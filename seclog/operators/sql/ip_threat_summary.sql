-- One profile per address across both stored tables, with its latest verdict.
WITH ssh AS (
    SELECT source_ip AS ip,
           count(*) FILTER (WHERE action = 'Failed Login') AS failed_logins,
           count(*) FILTER (WHERE action = 'Successful Login') AS successful_logins,
           min("timestamp") AS a0, max("timestamp") AS a1
    FROM auth_events WHERE source_ip <> '127.0.0.1'
    GROUP BY source_ip
), http AS (
    SELECT ip, count(*) AS web_hits,
           count(*) FILTER (WHERE contains(u, '..') OR contains(u, '/etc/') OR contains(u, '/win.ini')
                                  OR contains(u, 'boot.ini')) AS traversal_requests,
           count(*) FILTER (WHERE status >= 400) AS error_responses,
           min("timestamp") AS w0, max("timestamp") AS w1
    FROM (SELECT *, translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS u
          FROM web_requests)
    GROUP BY ip
), latest AS (
    SELECT ip, verdict FROM (
        SELECT ip, verdict, row_number() OVER (PARTITION BY ip ORDER BY labeled_at DESC, verdict_id DESC) AS rn
        FROM ip_verdicts)
    WHERE rn = 1
)
SELECT coalesce(ssh.ip, http.ip) AS ip,
       coalesce(failed_logins, 0) AS failed_logins,
       coalesce(successful_logins, 0) AS successful_logins,
       coalesce(web_hits, 0) AS web_hits,
       coalesce(traversal_requests, 0) AS traversal_requests,
       coalesce(error_responses, 0) AS error_responses,
       least(a0, w0) AS first_seen,
       greatest(a1, w1) AS last_seen,
       latest.verdict
FROM ssh FULL JOIN http ON ssh.ip = http.ip
LEFT JOIN latest ON latest.ip = coalesce(ssh.ip, http.ip)
