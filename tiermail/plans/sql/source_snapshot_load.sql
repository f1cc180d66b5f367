SELECT a.account_id, branch_id, code_id, description, coalesce(status_id = 1, false) AS active,
    r.account_id IS NOT NULL AS registered, email,
    coalesce(trim(email, ' ') <> '', false) AS email_present
FROM accounts a
LEFT JOIN registrations r ON r.account_id = a.account_id
LEFT JOIN account_codes USING (code_id)
