SELECT message_id, tier, banner_title, banner_body,
    CASE WHEN tier IS NOT NULL THEN 'informational' END AS severity, rule_hits, classification
FROM triaged
