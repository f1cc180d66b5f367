SELECT message_id, sender FROM mail ANTI JOIN entries ON email = sender
