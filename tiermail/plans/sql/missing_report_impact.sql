SELECT tier, count(message_id) AS affected, count(*) FILTER (holders > 1) AS lowered,
    count(*) FILTER (holders = 1) AS banner_lost,
    count(*) FILTER (holders = 1 AND threat) AS newly_malicious
FROM tiers LEFT JOIN (FROM mail JOIN latest_lists ON email = sender WHERE inbound) USING (tier)
GROUP BY tier
