SELECT message_id, n.export_date AS list_date, tier,
    CASE WHEN tier IS NOT NULL THEN 'Benign' WHEN threat THEN 'Malicious' END AS classification
FROM mail
LEFT JOIN nights n ON ts >= starts AND ts < ends
LEFT JOIN nightly_lists l
    ON l.export_date = n.export_date AND email = CASE WHEN inbound THEN sender END
