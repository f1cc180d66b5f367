SELECT message_id, rule_hits, classification FROM triaged WHERE classification = 'Benign'
