SELECT code_id, description, total_accounts, accounts_with_email, size_rank FROM code_counts
