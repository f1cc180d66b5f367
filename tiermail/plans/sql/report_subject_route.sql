SELECT mail_seq, tier, branch_id, recency FROM routed
