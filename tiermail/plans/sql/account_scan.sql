SELECT account_id, code_id, status_id, branch_id FROM accounts
