WITH paused AS (
    SELECT *,
        ts - lag(ts) OVER (PARTITION BY sender ORDER BY ts) > INTERVAL 30 MINUTE AS after_pause
    FROM inbound_mail WHERE sender IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sender ORDER BY ts) AS session_no
    FROM paused
)
SELECT sender, min(ts) AS session_start, max(ts) AS session_end, count(*) AS message_count,
    count(*) FILTER (is_malicious) AS malicious, count(tier) > 0 AS listed
FROM numbered
GROUP BY sender, session_no
