SELECT email, count(DISTINCT account_id) AS account_count,
    count(DISTINCT branch_id) AS branch_count, count(DISTINCT r.tier) AS tier_count,
    arg_min(r.tier, priority) AS tier, min(account_id) AS first_account_id
FROM source_rosters r
GROUP BY email
HAVING account_count > 1
