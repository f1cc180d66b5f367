SELECT message_id, tier_rule AS rule_name FROM triaged WHERE tier = 'digital'
