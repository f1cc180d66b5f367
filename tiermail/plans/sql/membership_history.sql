WITH continued AS (
    SELECT l.email, l.tier, l.export_date, next_date, later.email IS NOT NULL AS stays
    FROM nightly_lists l
    JOIN nights USING (export_date)
    LEFT JOIN nightly_lists later
        ON later.export_date = next_date AND later.email = l.email AND later.tier = l.tier
),
joined AS (
    SELECT email, tier, export_date AS valid_from FROM continued
    EXCEPT
    SELECT email, tier, next_date FROM continued WHERE stays
)
SELECT email, valid_from, tier, min(next_date) AS valid_to
FROM joined JOIN continued USING (email, tier)
WHERE NOT stays AND export_date >= valid_from
GROUP BY ALL
