WITH uncovered AS (
    SELECT email FROM account_addresses
    EXCEPT
    SELECT email FROM account_addresses JOIN tier_codes USING (code_id) WHERE status_id = 1
),
held AS (SELECT DISTINCT code_id, email FROM account_addresses WHERE status_id = 1),
codes AS (
    SELECT code_id, count(*) AS account_count
    FROM accounts ANTI JOIN tier_codes USING (code_id)
    WHERE status_id = 1 AND code_id IS NOT NULL
    GROUP BY code_id
)
SELECT code_id, description, account_count, count(DISTINCT held.email) AS addresses,
    count(DISTINCT uncovered.email) AS new_addresses, count(DISTINCT message_id) AS new_banners
FROM codes
LEFT JOIN account_codes USING (code_id)
LEFT JOIN held USING (code_id)
LEFT JOIN uncovered ON uncovered.email = held.email
LEFT JOIN (FROM mail WHERE inbound) ON sender = uncovered.email
GROUP BY ALL
