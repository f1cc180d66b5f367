SELECT date_trunc('hour', ts) AS hour_start, outcome, count(*) AS message_count
FROM inbound_mail
GROUP BY ALL
