SELECT account_id, email, lower(trim(email, ' ')) AS exported
FROM registrations
WHERE trim(email, ' ') <> ''
