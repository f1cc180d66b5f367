SELECT message_id, ts, sender, s.tier AS source_tier
FROM triaged JOIN source_lists s ON email = sender
WHERE classification = 'Malicious'
