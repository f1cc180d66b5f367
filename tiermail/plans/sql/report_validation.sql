WITH counted AS (
    SELECT mail_seq, count(record_no) AS records,
        count(*) FILTER (field_count > 1) AS wide_records,
        count(*) FILTER (record_no = 1 AND raw = 'EmailAddress') AS headers,
        count(*) FILTER (len(string_split(raw, '@')) <> 2) - headers AS bad_addresses
    FROM attachments LEFT JOIN csv_rows USING (mail_seq)
    WHERE csv_text IS NOT NULL
    GROUP BY mail_seq
)
SELECT mail_seq, records, wide_records, bad_addresses,
    CASE
        WHEN part_index IS NULL THEN 'no_csv'
        WHEN csv_text IS NULL THEN 'bad_encoding'
        WHEN records = 0 THEN 'empty'
        WHEN headers = 0 THEN 'no_header'
        WHEN wide_records > 0 THEN 'extra_columns'
        WHEN bad_addresses > 0 THEN 'bad_addresses'
        ELSE 'ok'
    END AS result
FROM (SELECT DISTINCT mail_seq FROM routed)
LEFT JOIN attachments USING (mail_seq)
LEFT JOIN counted USING (mail_seq)
