SELECT feed_seq, message_id, inbound, sender_email, verdict FROM feed
