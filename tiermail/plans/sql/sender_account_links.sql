WITH owners AS (
    SELECT email, first(tier ORDER BY priority) AS tier,
        first(account_id ORDER BY priority, account_id) AS account_id,
        count(DISTINCT account_id) AS account_count
    FROM source_rosters GROUP BY email
)
SELECT message_id, tier, account_id, account_count
FROM mail JOIN owners ON email = sender
WHERE inbound
