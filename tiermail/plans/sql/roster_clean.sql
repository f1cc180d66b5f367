SELECT export_date, tier, email, count(*) AS source_rows
FROM landed
WHERE contains(email, '@') AND NOT ends_with(email, '@staff.example')
GROUP BY ALL
