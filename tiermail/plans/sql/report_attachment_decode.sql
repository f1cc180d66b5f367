SELECT mail_seq, part_index, filename, payload_bytes, had_bom, csv_text IS NOT NULL AS valid_utf8,
    csv_text
FROM attachments
