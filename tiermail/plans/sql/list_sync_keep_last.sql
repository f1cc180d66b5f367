WITH chosen AS (
    SELECT tier, priority, max(mail_seq) AS mail_seq
    FROM routed JOIN attachments USING (mail_seq)
    WHERE csv_text <> ''
    GROUP BY branch_id, tier, priority
)
SELECT email, tier, mail_seq
FROM chosen JOIN reported USING (mail_seq)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY priority, mail_seq DESC) = 1
