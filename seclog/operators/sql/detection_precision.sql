-- Precision and recall of the brute-force rule against the latest verdicts.
WITH flagged AS (
    SELECT source_ip AS ip FROM auth_events WHERE action = 'Failed Login'
    GROUP BY source_ip HAVING count(*) > 5
), latest AS (
    SELECT ip, verdict FROM (
        SELECT ip, verdict, row_number() OVER (PARTITION BY ip ORDER BY labeled_at DESC, verdict_id DESC) AS rn
        FROM ip_verdicts)
    WHERE rn = 1
), c AS (
    SELECT count(*) FILTER (WHERE f.ip IS NOT NULL AND l.verdict = 'malicious') AS tp,
           count(*) FILTER (WHERE f.ip IS NOT NULL AND l.verdict = 'benign') AS fp,
           count(*) FILTER (WHERE f.ip IS NULL AND l.verdict = 'malicious') AS fn,
           count(*) FILTER (WHERE f.ip IS NOT NULL AND l.verdict IS NULL) AS unlabelled_flagged
    FROM flagged f FULL JOIN latest l ON f.ip = l.ip
)
SELECT tp, fp, fn, unlabelled_flagged,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
