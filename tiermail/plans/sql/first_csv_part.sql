SELECT mail_seq, part_index, filename FROM attachments
