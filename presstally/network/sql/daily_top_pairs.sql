SELECT
    one.day_key AS day,
    one.name AS name_a,
    other.name AS name_b,
    count(*) AS together,
    row_number() OVER (PARTITION BY one.day_key ORDER BY count(*) DESC, one.name, other.name) AS rnk
FROM cast_members AS one
JOIN cast_members AS other ON one.row_id = other.row_id AND one.name < other.name
GROUP BY one.day_key, one.name, other.name
QUALIFY rnk <= 10
