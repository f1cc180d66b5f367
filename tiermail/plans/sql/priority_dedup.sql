SELECT export_date, email, tier, priority, (holders - 1)::INT AS removed
FROM nightly_lists JOIN tiers USING (tier)
