SELECT account_id, email FROM registrations WHERE trim(email, ' ') <> ''
