WITH firsts AS (
    SELECT night, branch_id, min(received_at) AS delivered_at
    FROM routed JOIN csv_parts USING (mail_seq)
    GROUP BY night, branch_id, tier
)
SELECT night, branch_id, count(*)::INT AS tiers_seen,
    CASE WHEN tiers_seen = needed THEN max(delivered_at) END AS ready_at,
    coalesce(ready_at < night + TIME '23:30', false) AS in_time
FROM firsts, (SELECT count(*) AS needed FROM tiers)
GROUP BY night, branch_id, needed
