SELECT tier, email FROM latest_rosters
EXCEPT
SELECT t.tier, email FROM tiers t JOIN latest_rosters r ON r.priority < t.priority
