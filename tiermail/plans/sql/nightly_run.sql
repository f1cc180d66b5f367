SELECT message_id, tier, banner_title,
    CASE WHEN tier IS NOT NULL THEN 'Benign' WHEN threat THEN 'Malicious' END AS classification
FROM mail
LEFT JOIN source_lists ON email = CASE WHEN inbound THEN sender END
LEFT JOIN tiers USING (tier)
