SELECT mail_date, coalesce(m.tier, 'none') AS tier,
    row_number() OVER (PARTITION BY mail_date, m.tier ORDER BY count(*) DESC, sender)::INT
        AS sender_rank,
    sender, count(*) AS message_count
FROM inbound_mail m
WHERE sender IS NOT NULL
GROUP BY mail_date, m.tier, sender
QUALIFY sender_rank <= 10
