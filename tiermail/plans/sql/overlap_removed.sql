SELECT export_date, count(email) - count(DISTINCT email) AS removed
FROM nights LEFT JOIN rosters USING (export_date)
GROUP BY export_date
