SELECT message_id, ts, sender, recipient_email,
    coalesce(string_agg(DISTINCT hit.name, '|' ORDER BY hit.name), '') AS rule_names
FROM (SELECT *, unnest(other_rules) AS hit FROM triaged WHERE classification = 'Malicious')
GROUP BY ALL
