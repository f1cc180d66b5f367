SELECT message_id, ts, inbound, sender_email, verdict, feed_seq,
    CASE WHEN message_id IN (SELECT message_id FROM messages) THEN 'updated' ELSE 'inserted' END
        AS change
FROM feed_winners
UNION ALL
SELECT message_id, ts, inbound, sender_email, verdict, NULL, 'kept'
FROM mail ANTI JOIN feed_winners USING (message_id)
