WITH per_tier AS (
    SELECT coalesce(e.email, '') AS email, tier, priority, count(*) AS copies,
        count(*) FILTER (entry <> e.email) AS altered
    FROM entries e GROUP BY ALL
)
SELECT email, string_agg(tier, ',' ORDER BY priority) AS in_tiers, count(*) > 1 AS overlapping,
    max(copies) > 1 AS repeated, max(altered) > 0 AS not_normalised,
    ends_with(email, '@staff.example') AS staff, NOT contains(email, '@') AS not_address
FROM per_tier
GROUP BY email
HAVING overlapping OR repeated OR not_normalised OR staff OR not_address
