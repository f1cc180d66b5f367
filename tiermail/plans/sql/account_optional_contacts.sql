SELECT a.account_id, email, code_id, status_id, branch_id, r.account_id IS NOT NULL AS registered
FROM accounts a LEFT JOIN registrations r ON r.account_id = a.account_id
