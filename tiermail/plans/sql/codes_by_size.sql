SELECT size_rank, code_id, total_accounts FROM code_counts
