SELECT code_id, account_id, status_id, branch_id, description
FROM accounts JOIN account_codes USING (code_id)
