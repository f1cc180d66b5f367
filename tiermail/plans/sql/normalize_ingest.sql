SELECT export_date, tier, raw_email, email FROM landed
