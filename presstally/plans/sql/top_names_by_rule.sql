SELECT
    *, row_number() OVER (PARTITION BY name_rule, day ORDER BY rnk, name) <= 10 AS in_exact_ten
FROM rule_ranks
WHERE rnk <= 10
