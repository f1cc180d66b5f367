SELECT mail_seq, part_index, content_type, filename, octet_length(payload) AS payload_bytes
FROM csv_parts
