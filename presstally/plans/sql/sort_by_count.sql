SELECT
    day, name, mentions,
    row_number() OVER (ORDER BY mentions DESC, day NULLS FIRST, name) AS place
FROM key_ranks
