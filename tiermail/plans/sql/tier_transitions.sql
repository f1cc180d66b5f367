SELECT export_date, coalesce(before.tier, 'none') AS from_tier,
    coalesce(after.tier, 'none') AS to_tier, count(*) AS addresses
FROM (
    SELECT next_date AS export_date, email, tier FROM nightly_lists JOIN nights USING (export_date)
) before
FULL JOIN nightly_lists after USING (export_date, email)
WHERE export_date > (SELECT min(export_date) FROM roster_rows)
GROUP BY ALL
