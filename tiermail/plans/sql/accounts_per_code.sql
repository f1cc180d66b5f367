SELECT code_id, description, total_accounts FROM code_counts
