WITH days AS (
    SELECT mail_date, count(*) AS total, count(DISTINCT sender) AS senders
    FROM inbound_mail GROUP BY mail_date
)
SELECT mail_date, outcome, count(*) AS message_count, count(DISTINCT sender) AS sender_count,
    count(*) / total AS share
FROM inbound_mail JOIN days USING (mail_date)
GROUP BY mail_date, outcome, total
UNION ALL
SELECT mail_date, 'all', total, senders, 1 FROM days
