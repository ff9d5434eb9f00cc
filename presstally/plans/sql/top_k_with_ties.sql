SELECT day, name, mentions, rnk FROM rule_ranks WHERE name_rule = 'strip' AND rnk <= 10
