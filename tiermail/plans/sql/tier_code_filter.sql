SELECT DISTINCT account_id, code_id, status_id, branch_id, tier
FROM accounts JOIN tier_codes USING (code_id)
WHERE status_id = 1
