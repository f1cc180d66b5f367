SELECT mail_date, count(*) FILTER (is_malicious) AS scored_malicious,
    count(*) FILTER (is_malicious AND rule_hits > 0) AS core_quarantined,
    count(*) FILTER (is_malicious AND tier IS NOT NULL) AS conflicts,
    count(*) FILTER (classification = 'Malicious') AS custom_quarantined,
    count(*) FILTER (is_malicious AND rule_hits = 0) AS untriggered
FROM inbound_mail
GROUP BY mail_date
