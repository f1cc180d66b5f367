SELECT message_id, feed_seq, verdict, tier,
    CASE
        WHEN tier IS NOT NULL THEN 'Benign'
        WHEN inbound AND rule_hits > 0 AND verdict = 'malicious' THEN 'Malicious'
    END AS classification
FROM feed_winners
LEFT JOIN live_lists ON email = CASE WHEN inbound THEN lower(regexp_replace(
    sender_email, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) END
