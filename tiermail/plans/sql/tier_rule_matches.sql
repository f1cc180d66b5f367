WITH held AS (
    SELECT message_id, coalesce(inbound, false) AS inbound,
        EXISTS (FROM entries WHERE email = sender AND tier = 'full') AS in_full,
        EXISTS (FROM entries WHERE email = sender AND tier = 'digital') AS in_digital,
        EXISTS (FROM entries WHERE email = sender AND tier = 'limited') AS in_limited
    FROM mail
)
SELECT message_id, in_full, in_digital, in_limited,
    inbound AND in_full AS rule_full,
    inbound AND in_digital AND NOT in_full AS rule_digital,
    inbound AND in_limited AND NOT in_full AND NOT in_digital AS rule_limited
FROM held
