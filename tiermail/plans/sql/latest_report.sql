SELECT branch_id, tier, mail_seq, reports_found FROM routed WHERE recency = 1
