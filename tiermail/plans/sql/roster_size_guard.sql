WITH calendar AS (
    SELECT unnest(generate_series(min(export_date), max(export_date), INTERVAL 1 DAY))::DATE
        AS export_date
    FROM roster_rows
),
sizes AS (
    SELECT export_date, tier, count(email) AS cleaned
    FROM (SELECT export_date, tier FROM calendar, tiers) LEFT JOIN rosters USING (export_date, tier)
    GROUP BY ALL
),
compared AS (
    SELECT s.export_date, s.tier, s.cleaned, median(o.cleaned)::DOUBLE AS baseline
    FROM sizes s
    LEFT JOIN sizes o
        ON o.tier = s.tier AND o.cleaned > 0 AND s.export_date - o.export_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN cleaned = 0 THEN 'empty'
        WHEN baseline IS NULL THEN 'no_baseline'
        WHEN cleaned * 5 < baseline * 4 THEN 'shrunk'
        WHEN cleaned * 5 > baseline * 6 THEN 'grown'
        ELSE 'ok'
    END AS status
FROM compared
