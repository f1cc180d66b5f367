WITH sized AS (
    SELECT n.export_date, h.tier AS higher_tier, l.tier AS lower_tier,
        count(*) FILTER (r.tier = h.tier) AS higher, count(*) FILTER (r.tier = l.tier) AS lower,
        count(DISTINCT email) FILTER (r.tier IN (h.tier, l.tier)) AS in_either
    FROM nights n
    JOIN (tiers h JOIN tiers l ON h.priority < l.priority) ON true
    LEFT JOIN rosters r ON r.export_date = n.export_date
    GROUP BY ALL
)
SELECT export_date, higher_tier, lower_tier, higher + lower - in_either AS in_both,
    in_either - lower AS only_higher, in_either - higher AS only_lower, in_either
FROM sized
