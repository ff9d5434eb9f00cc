SELECT format('[{},{},{},{}]', coalesce(day, 'null'), name, mentions, rnk) AS line
FROM rule_ranks
WHERE name_rule = 'strip' AND rnk <= 10
