WITH trusted AS (
    SELECT mail_seq, tier, priority
    FROM routed
    WHERE regexp_full_match(
        lower(sender), '[\t-\r\x1c-\x1f\x85\pZ]*reports@ledgerhost\.example[\t-\r\x1c-\x1f\x85\pZ]*'
    )
    QUALIFY mail_seq = max(mail_seq) OVER (PARTITION BY branch_id, tier)
),
genuine AS (
    SELECT email, arg_min(tier, priority) AS genuine_tier
    FROM trusted JOIN reported USING (mail_seq) GROUP BY email
),
published AS (
    SELECT email, arg_min(tier, priority) AS published_tier
    FROM routed JOIN reported USING (mail_seq) WHERE recency = 1 GROUP BY email
)
SELECT email, genuine_tier, published_tier,
    CASE
        WHEN published_tier IS NULL THEN 'missing'
        WHEN genuine_tier IS NULL THEN 'injected'
        ELSE 'wrong_tier'
    END AS issue
FROM genuine FULL JOIN published USING (email)
WHERE genuine_tier IS DISTINCT FROM published_tier
