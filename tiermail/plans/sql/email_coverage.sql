SELECT code_id, accounts_with_email, accounts_with_email / total_accounts AS coverage
FROM code_counts
