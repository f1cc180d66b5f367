SELECT mail_seq, m.branch_id, count(tier)::INT AS matched_tiers, count(tier) > 0 AS retired,
    CASE
        WHEN min(recency) = 1 THEN 'chosen'
        WHEN count(tier) > 0 THEN 'superseded'
        ELSE 'pending'
    END AS disposition
FROM report_mail m LEFT JOIN routed USING (mail_seq)
GROUP BY mail_seq, m.branch_id
