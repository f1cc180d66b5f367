SELECT account_id,
    CASE
        WHEN status_id IS DISTINCT FROM 1 THEN 'inactive'
        WHEN NOT EXISTS (FROM tier_codes c JOIN tiers USING (tier) WHERE c.code_id = a.code_id)
            THEN 'no_tier'
        WHEN account_id NOT IN (SELECT account_id FROM registrations) THEN 'no_registration'
        WHEN account_id NOT IN (SELECT account_id FROM registrations WHERE contains(email, '@'))
            THEN 'no_address'
        WHEN account_id NOT IN (SELECT account_id FROM account_addresses) THEN 'staff_address'
        ELSE 'listed'
    END AS outcome,
    (
        SELECT arg_min(tier, priority)
        FROM account_addresses own JOIN source_rosters USING (email)
        WHERE own.account_id = a.account_id
    ) AS banner_tier
FROM accounts a
