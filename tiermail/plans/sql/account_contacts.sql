SELECT account_id, email, code_id, status_id, branch_id
FROM registrations JOIN accounts USING (account_id)
