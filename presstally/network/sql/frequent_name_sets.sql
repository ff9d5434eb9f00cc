WITH bar AS (
    SELECT greatest(5, count(DISTINCT row_id) / 500) AS needed FROM cast_members
),
ones AS (
    SELECT row_id, name
    FROM cast_members
    QUALIFY count(*) OVER (PARTITION BY name) >= (SELECT needed FROM bar)
),
twos AS (
    SELECT row_id, stem.name || ';' || ones.name AS name_set, ones.name AS last_name
    FROM ones AS stem JOIN ones USING (row_id)
    WHERE ones.name > stem.name
    QUALIFY count(*) OVER (PARTITION BY stem.name, ones.name) >= (SELECT needed FROM bar)
),
threes AS (
    SELECT row_id, twos.name_set || ';' || name AS name_set, name AS last_name
    FROM twos JOIN ones USING (row_id)
    WHERE name > twos.last_name
    QUALIFY count(*) OVER (PARTITION BY twos.name_set, name) >= (SELECT needed FROM bar)
),
occurrences AS (
    SELECT name_set, 2 AS set_size FROM twos
    UNION ALL
    SELECT name_set, 3 FROM threes
    UNION ALL
    SELECT name_set || ';' || name, 4 FROM threes JOIN ones USING (row_id) WHERE name > last_name
)
SELECT name_set, set_size::BIGINT AS set_size, count(*) AS support
FROM occurrences
GROUP BY ALL
HAVING support >= (SELECT needed FROM bar)
