SELECT mail_seq, record_no, raw, field_count FROM csv_rows
