SELECT
    one.name AS name_a,
    other.name AS name_b,
    count(*) AS near_count,
    min(abs(one.char_offset - other.char_offset)) AS min_distance
FROM mention_rows AS one
JOIN mention_rows AS other ON one.row_id = other.row_id AND one.name < other.name
WHERE abs(one.char_offset - other.char_offset) <= 100
GROUP BY ALL
