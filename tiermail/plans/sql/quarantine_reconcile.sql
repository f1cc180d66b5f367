SELECT message_id, if(is_held, 'quarantine', 'release') AS action, new_verdict AS verdict, listed
FROM (
    SELECT message_id, m.threat AND m.tier IS NULL AS was_held, l.email IS NOT NULL AS listed,
        if(f.feed_seq IS NULL, m.verdict, f.verdict) AS new_verdict,
        coalesce(m.inbound AND m.other_hits > 0 AND new_verdict = 'malicious' AND NOT listed, false)
            AS is_held
    FROM triaged m
    LEFT JOIN feed_winners f USING (message_id)
    LEFT JOIN latest_lists l ON l.email = m.sender
)
WHERE was_held <> is_held
