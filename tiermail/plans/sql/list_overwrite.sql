SELECT list_name, email AS entry FROM latest_lists
UNION ALL
SELECT list_name, entry FROM list_entries WHERE list_name NOT IN (SELECT list_name FROM tiers)
