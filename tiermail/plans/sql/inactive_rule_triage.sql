SELECT message_id, tier AS list_tier,
    CASE WHEN tier <> 'digital' THEN banner_title END AS banner_title,
    CASE WHEN tier <> 'digital' THEN 'Benign' WHEN threat THEN 'Malicious' END AS classification
FROM triaged
