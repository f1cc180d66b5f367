-- The terms in which the other files of this folder state each job's result, in DuckDB's dialect.
-- They are written for plainness and share no logic with the Spark code that they check.
WITH
registered AS (
    SELECT account_id, email AS typed,
        lower(regexp_replace(email, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))
            AS email
    FROM registrations
),
account_addresses AS (
    SELECT DISTINCT accounts.*, email
    FROM accounts JOIN registered USING (account_id)
    WHERE contains(email, '@') AND NOT ends_with(email, '@staff.example')
),
exported AS (
    SELECT DISTINCT tier, lower(trim(r.email, ' ')) AS email
    FROM registrations r JOIN accounts USING (account_id) JOIN tier_codes USING (code_id)
    WHERE status_id = 1 AND trim(r.email, ' ') <> ''
        AND NOT ends_with(lower(trim(r.email, ' ')), '@staff.example')
),
code_counts AS (
    SELECT code_id, description, count(*) AS total_accounts,
        count(*) FILTER (trim(email, ' ') <> '') AS accounts_with_email,
        row_number() OVER (ORDER BY count(*) DESC, code_id)::INT AS size_rank
    FROM accounts JOIN account_codes USING (code_id) LEFT JOIN registrations USING (account_id)
    WHERE status_id = 1
    GROUP BY code_id, description
),
source_rosters AS (
    SELECT DISTINCT account_id, branch_id, email, tier, priority
    FROM account_addresses JOIN tier_codes USING (code_id) JOIN tiers USING (tier)
    WHERE status_id = 1
),
source_lists AS (SELECT email, arg_min(tier, priority) AS tier FROM source_rosters GROUP BY email),

landed AS (
    SELECT *,
        lower(regexp_replace(
            raw_email, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS email
    FROM roster_rows
),
rosters AS (
    SELECT DISTINCT export_date, tier, priority, email
    FROM landed JOIN tiers USING (tier)
    WHERE contains(email, '@') AND NOT ends_with(email, '@staff.example')
),
nights AS (
    SELECT export_date, lead(export_date) OVER (ORDER BY export_date) AS next_date,
        export_date + TIME '23:30' AS starts,
        coalesce(next_date + TIME '23:30', TIMESTAMP 'infinity') AS ends
    FROM (SELECT DISTINCT export_date FROM roster_rows)
),
nightly_lists AS (
    SELECT export_date, email, arg_min(tier, priority) AS tier, count(*) AS holders
    FROM rosters GROUP BY export_date, email
),
latest_rosters AS (
    SELECT * FROM rosters WHERE export_date = (SELECT max(export_date) FROM roster_rows)
),
latest_lists AS (
    SELECT email, tier, holders, list_name
    FROM nightly_lists JOIN tiers USING (tier)
    WHERE export_date = (SELECT max(export_date) FROM roster_rows)
),

entries AS (
    SELECT tier, priority, list_name, entry,
        lower(regexp_replace(entry, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))
            AS email
    FROM list_entries JOIN tiers USING (list_name)
),
live_lists AS (
    SELECT email, arg_min(tier, priority) AS tier FROM entries WHERE email <> '' GROUP BY email
),
mail AS (
    SELECT *, ts::DATE AS mail_date,
        nullif(lower(regexp_replace(
            sender_email, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '')
            AS sender,
        coalesce(len(other_rules), 0) AS other_hits,
        coalesce(verdict = 'malicious', false) AS is_malicious,
        coalesce(inbound, false) AND other_hits > 0 AND is_malicious AS threat
    FROM (SELECT DISTINCT * FROM messages)
),
triaged AS (
    SELECT mail.*, tier, rule_name AS tier_rule, banner_title, banner_body,
        (other_hits + (tier IS NOT NULL)::INT)::INT AS rule_hits,
        CASE WHEN tier IS NOT NULL THEN 'Benign' WHEN threat THEN 'Malicious' END AS classification,
        coalesce(tier, CASE WHEN threat THEN 'quarantined' ELSE 'untouched' END) AS outcome
    FROM mail
    LEFT JOIN live_lists ON email = CASE WHEN inbound THEN sender END
    LEFT JOIN tiers USING (tier)
),
inbound_mail AS (SELECT * FROM triaged WHERE inbound),
strangers AS (
    SELECT sender, count(*) AS message_count, count(*) FILTER (is_malicious) AS malicious,
        max(ts) AS last_seen
    FROM inbound_mail WHERE tier IS NULL AND sender IS NOT NULL GROUP BY sender
),

feed_checked AS (
    SELECT feed_seq, j,
        CASE
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(j, '$.id') NOT IN ('BIGINT', 'UBIGINT')
                OR try_cast(j ->> '$.id' AS BIGINT) IS NULL THEN 'bad_id'
            WHEN strftime(try_cast(j ->> '$.received' AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
                = (j ->> '$.received') THEN 'ok'
            ELSE 'bad_time'
        END AS status
    FROM (SELECT feed_seq, try_cast(doc AS JSON) AS j FROM message_feed)
),
feed AS (
    SELECT feed_seq, try_cast(j ->> '$.id' AS BIGINT) AS message_id,
        try_cast(j ->> '$.received' AS TIMESTAMP) AS ts,
        try_cast(j ->> '$.type.inbound' AS BOOLEAN) AS inbound,
        j ->> '$.sender.email.email' AS sender_email, j ->> '$.subject' AS subject,
        j ->> '$.ml.attack_score.verdict' AS verdict,
        coalesce(json_array_length(j, '$.triage.flagged_rules'), 0)::INT AS rule_hits
    FROM feed_checked WHERE status = 'ok'
),
feed_winners AS (
    SELECT * FROM feed QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY message_id)
),

routed AS (
    SELECT mail_seq, branch_id, received_at, sender, tier, priority,
        (received_at - INTERVAL 23 HOUR)::DATE AS night,
        row_number() OVER (PARTITION BY branch_id, tier ORDER BY mail_seq DESC)::INT AS recency,
        count(*) OVER (PARTITION BY branch_id, tier) AS reports_found
    FROM report_mail m JOIN tiers t ON contains(lower(m.subject), lower(t.subject))
),
mail_parts AS (
    SELECT mail_seq, (generate_subscripts(mime_parts, 1) - 1)::INT AS part_index,
        unnest(mime_parts, recursive := true)
    FROM report_mail
),
csv_parts AS (
    SELECT * FROM mail_parts WHERE content_type = 'text/csv' OR ends_with(lower(filename), '.csv')
),
attachments AS (
    SELECT mail_seq, part_index, filename, coalesce(octet_length(payload), 0) AS payload_bytes,
        coalesce(starts_with(hex(payload), 'EFBBBF'), false) AS had_bom,
        regexp_replace(try(decode(coalesce(payload, ''::BLOB))), '^\x{FEFF}', '') AS csv_text
    FROM csv_parts QUALIFY part_index = min(part_index) OVER (PARTITION BY mail_seq)
),
csv_lines AS (
    SELECT mail_seq, generate_subscripts(found, 1) AS record_no, unnest(found) AS line
    FROM (
        SELECT mail_seq, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS found
        FROM attachments
    )
),
csv_rows AS (
    SELECT mail_seq, record_no,
        CASE
            WHEN starts_with(line, '"')
                THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
            ELSE split_part(line, ',', 1)
        END AS raw,
        len(string_split(regexp_replace(line, '"[^"]*"', '', 'g'), ','))::INT AS field_count
    FROM csv_lines
),
reported AS (
    SELECT mail_seq,
        lower(regexp_replace(raw, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))
            AS email
    FROM csv_rows WHERE contains(email, '@') AND NOT ends_with(email, '@staff.example')
)
