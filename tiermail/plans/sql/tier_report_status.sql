SELECT branch_id, tier, coalesce(reports_found, 0) AS reports_found, mail_seq, part_index,
    payload_bytes,
    CASE
        WHEN mail_seq IS NULL THEN 'no_mail'
        WHEN part_index IS NULL THEN 'no_csv'
        WHEN csv_text IS NULL THEN 'bad_encoding'
        WHEN csv_text = '' THEN 'empty_csv'
        ELSE 'ok'
    END AS report_status
FROM (SELECT DISTINCT branch_id, tier FROM report_mail, tiers)
LEFT JOIN (FROM routed WHERE recency = 1) USING (branch_id, tier)
LEFT JOIN attachments USING (mail_seq)
