WITH marked AS (
    SELECT *,
        coalesce(regexp_full_match(
            lower(sender),
            '[\t-\r\x1c-\x1f\x85\pZ]*reports@ledgerhost\.example[\t-\r\x1c-\x1f\x85\pZ]*'
        ), false) AS genuine
    FROM routed
)
SELECT mail_seq, tier, branch_id, sender, mail_seq IN (SELECT mail_seq FROM csv_parts) AS has_csv,
    recency = 1 AS is_newest,
    (
        SELECT max(o.mail_seq) FROM marked o
        WHERE o.genuine AND o.branch_id = m.branch_id AND o.tier = m.tier
            AND o.mail_seq < m.mail_seq
    ) AS displaced_seq
FROM marked m
WHERE NOT genuine
