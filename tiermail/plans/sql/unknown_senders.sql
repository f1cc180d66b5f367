SELECT sender, message_count, last_seen,
    CASE
        WHEN NOT contains(sender, '@') THEN 'not_address'
        WHEN ends_with(sender, '@staff.example') THEN 'staff'
        WHEN sender NOT IN (SELECT email FROM account_addresses) THEN 'no_account'
        WHEN sender NOT IN (SELECT email FROM account_addresses WHERE status_id = 1) THEN 'inactive'
        WHEN sender NOT IN (
            SELECT email FROM account_addresses JOIN tier_codes USING (code_id) WHERE status_id = 1
        ) THEN 'no_tier'
        ELSE 'not_synced'
    END AS reason
FROM strangers
