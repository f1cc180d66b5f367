SELECT export_date, tier, raw_email FROM roster_rows WHERE raw_email LIKE '%@%'
