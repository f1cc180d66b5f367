WITH overrides AS (
    SELECT tier, list_name,
        nullif(regexp_replace(
            list_id_override, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '')
            AS given
    FROM tiers
),
catalog AS (
    SELECT list_name, arg_min(list_id, catalog_pos) AS listed FROM list_catalog GROUP BY list_name
)
SELECT DISTINCT tier, entry, coalesce(given, listed) AS list_id,
    CASE WHEN given IS NULL THEN 'catalog' ELSE 'override' END AS id_source
FROM overrides LEFT JOIN catalog USING (list_name) JOIN entries USING (tier)
WHERE entry IS NOT NULL
