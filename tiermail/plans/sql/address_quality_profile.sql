SELECT branch_id,
    CASE
        WHEN email IS NULL THEN 'null'
        WHEN email = '' THEN 'blank'
        WHEN NOT contains(email, '@') THEN 'no_at'
        WHEN ends_with(email, '@staff.example') THEN 'staff'
        WHEN email LIKE '%@%@%' THEN 'several_at'
        WHEN email LIKE '@%' OR email LIKE '%@' OR regexp_matches(email, '[ ,;"]') THEN 'malformed'
        WHEN email <> typed THEN 'repaired'
        ELSE 'clean'
    END AS quality,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY branch_id) AS share
FROM registered JOIN accounts USING (account_id)
GROUP BY branch_id, quality
