SELECT export_date, r.tier, email, l.tier AS winning_tier
FROM rosters r JOIN nightly_lists l USING (export_date, email)
WHERE r.tier <> l.tier
