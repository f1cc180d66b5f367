SELECT message_id, n.export_date AS list_date, next_date, shown.tier AS shown_tier,
    coming.tier AS next_tier
FROM mail
JOIN nights n ON ts >= starts AND ts < ends
LEFT JOIN nightly_lists shown ON shown.export_date = n.export_date AND shown.email = sender
LEFT JOIN nightly_lists coming ON coming.export_date = next_date AND coming.email = sender
WHERE inbound AND next_date IS NOT NULL AND shown.tier IS DISTINCT FROM coming.tier
