SELECT message_id,
    tier IS NOT NULL OR message_id IN (
        SELECT message_id
        FROM (SELECT message_id, unnest(other_rules).name AS rule_name FROM mail)
        JOIN tiers USING (rule_name)
    ) AS member_hit
FROM triaged
WHERE rule_hits > 0
