SELECT DISTINCT message_id, sender, list_name FROM mail JOIN entries ON email = sender
