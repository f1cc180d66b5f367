SELECT regexp_extract(sender, '@([^@]+)$', 1) AS domain, count(*) AS message_count,
    count(DISTINCT sender) AS sender_count,
    count(DISTINCT sender) FILTER (tier IS NOT NULL) AS listed_senders,
    count(*) FILTER (classification = 'Malicious') AS quarantined,
    count(*) FILTER (is_malicious) / nullif(count(verdict), 0) AS malicious_share
FROM inbound_mail
WHERE domain <> ''
GROUP BY domain
