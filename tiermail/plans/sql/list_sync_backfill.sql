WITH chosen AS (
    SELECT (received_at + INTERVAL 30 MINUTE)::DATE AS run_date, tier, priority,
        max(mail_seq) AS mail_seq
    FROM routed
    GROUP BY run_date, branch_id, tier, priority
)
SELECT run_date, email, arg_min(tier, priority) AS tier
FROM chosen JOIN reported USING (mail_seq)
GROUP BY run_date, email
