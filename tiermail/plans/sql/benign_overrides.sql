SELECT sender, tier, count(*) AS message_count,
    count(*) FILTER (verdict = 'malicious') AS malicious,
    count(*) FILTER (verdict = 'suspicious') AS suspicious,
    min(ts) FILTER (verdict IN ('malicious', 'suspicious')) AS first_override,
    max(ts) FILTER (verdict IN ('malicious', 'suspicious')) AS last_override
FROM inbound_mail
WHERE tier IS NOT NULL
GROUP BY sender, tier
HAVING malicious + suspicious > 0
