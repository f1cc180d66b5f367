SELECT feed_seq, status, message_id, ts, inbound, sender_email, subject, verdict, rule_hits
FROM feed_checked LEFT JOIN feed USING (feed_seq)
