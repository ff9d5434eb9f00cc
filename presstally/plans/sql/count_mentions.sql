SELECT day, name, mentions FROM rule_ranks WHERE name_rule = 'strip'
