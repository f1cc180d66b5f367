SELECT tier, email, row_number() OVER (PARTITION BY tier ORDER BY email) AS sort_pos FROM exported
