WITH hits AS (
    SELECT *, count(*) OVER (PARTITION BY message_id) AS rules
    FROM (
        SELECT DISTINCT message_id, classification, unnest(other_rules).name AS rule_name
        FROM inbound_mail
    )
    WHERE rule_name IS NOT NULL
)
SELECT rule_name, count(*) AS message_count,
    count(*) FILTER (classification = 'Benign') AS member_messages,
    count(*) FILTER (classification = 'Malicious') AS quarantined,
    count(*) FILTER (classification = 'Malicious' AND rules = 1) AS sole_trigger
FROM hits
GROUP BY rule_name
