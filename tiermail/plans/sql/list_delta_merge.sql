WITH held AS (SELECT list_name, entry FROM entries WHERE entry IS NOT NULL),
wanted AS (SELECT list_name, email AS entry FROM latest_lists)
SELECT *, 'add' AS action FROM (FROM wanted EXCEPT FROM held)
UNION ALL
SELECT *, 'remove' FROM (FROM held EXCEPT FROM wanted)
