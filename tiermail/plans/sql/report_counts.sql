SELECT tier, count(mail_seq) AS reports_found,
    coalesce(sum(payload_bytes) FILTER (recency = 1), 0)::BIGINT AS payload_bytes
FROM tiers LEFT JOIN routed USING (tier) LEFT JOIN attachments USING (mail_seq)
GROUP BY tier
