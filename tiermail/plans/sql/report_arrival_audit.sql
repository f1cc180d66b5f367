SELECT night, branch_id, tier, count(mail_seq) AS reports, min(received_at) AS first_received,
    CASE
        WHEN reports = 0 THEN 'missing'
        WHEN first_received < night + TIME '23:30' THEN 'on_time'
        ELSE 'late'
    END AS status
FROM (
    SELECT night, branch_id, tier
    FROM (SELECT DISTINCT night FROM routed), (SELECT DISTINCT branch_id FROM report_mail), tiers
)
LEFT JOIN routed USING (night, branch_id, tier)
GROUP BY night, branch_id, tier
