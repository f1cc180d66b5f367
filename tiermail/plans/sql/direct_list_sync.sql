SELECT email, tier, priority, list_name FROM source_lists JOIN tiers USING (tier)
