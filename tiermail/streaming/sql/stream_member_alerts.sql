SELECT message_id, sender, ts,
    count(*) OVER (PARTITION BY sender ORDER BY ts RANGE INTERVAL 1 HOUR PRECEDING) AS strikes
FROM inbound_mail
WHERE tier IS NOT NULL AND is_malicious
QUALIFY strikes >= 3
