WITH hits AS (
    SELECT message_id, 1 AS hit_pos, tier_rule AS rule_name FROM triaged WHERE tier IS NOT NULL
    UNION ALL
    SELECT message_id, generate_subscripts(other_rules, 1) + (tier IS NOT NULL)::INT,
        unnest(other_rules).name
    FROM triaged
)
SELECT message_id, hit_pos::INT AS hit_pos, rule_name,
    bool_or(coalesce(rule_name IN (SELECT rule_name FROM tiers), false))
        OVER (PARTITION BY message_id) AS member_hit
FROM hits
