SELECT email, s.tier AS source_tier, l.tier AS list_tier,
    CASE WHEN l.tier IS NULL THEN 'missing' WHEN s.tier IS NULL THEN 'stale' ELSE 'wrong_tier' END
        AS issue
FROM source_lists s FULL JOIN live_lists l USING (email)
WHERE s.tier IS DISTINCT FROM l.tier
