SELECT email, tier, code_id, description
FROM account_addresses
JOIN tier_codes USING (code_id)
JOIN tiers USING (tier)
LEFT JOIN account_codes USING (code_id)
WHERE status_id = 1
QUALIFY row_number() OVER (PARTITION BY email ORDER BY priority, code_id) = 1
