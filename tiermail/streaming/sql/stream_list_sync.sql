SELECT email, arg_min(tier, priority) AS tier
FROM routed JOIN reported USING (mail_seq)
WHERE recency = 1
GROUP BY email
