SELECT {'day': day, 'name': name} AS key, mentions FROM rule_ranks WHERE name_rule = 'head'
