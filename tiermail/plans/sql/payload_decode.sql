SELECT mail_seq, part_index, regexp_replace(try(decode(payload)), '^\x{FEFF}', '') AS text
FROM mail_parts WHERE payload IS NOT NULL
