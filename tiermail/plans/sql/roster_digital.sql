SELECT email, row_number() OVER (ORDER BY email) AS sort_pos FROM exported WHERE tier = 'digital'
