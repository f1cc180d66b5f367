WITH counted AS (
    SELECT g.export_date, g.tier, count(l.tier) AS raw_rows,
        raw_rows - count(*) FILTER (contains(email, '@')) AS not_address,
        count(*) FILTER (ends_with(email, '@staff.example')) AS staff_skipped,
        (SELECT count(*) FROM rosters r WHERE r.export_date = g.export_date AND r.tier = g.tier)
            AS cleaned,
        (SELECT count(*) FROM nightly_lists p
            WHERE p.export_date = g.export_date AND p.tier = g.tier) AS published
    FROM (SELECT export_date, tier FROM nights, tiers) g
    LEFT JOIN landed l ON l.export_date = g.export_date AND l.tier = g.tier
    GROUP BY g.export_date, g.tier
)
SELECT export_date, tier, raw_rows, not_address, staff_skipped,
    raw_rows - not_address - staff_skipped - cleaned AS repeats, cleaned,
    cleaned - published AS removed, published
FROM counted
