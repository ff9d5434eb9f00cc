WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM articles)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
),
positions AS (
    SELECT column_name AS field_name, row_number() OVER () - 1 AS field_no
    FROM (DESCRIBE SELECT * EXCLUDE loaded_at FROM articles)
)
SELECT
    positions.field_name,
    field_no,
    count(cells.field_name) - count(value) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(*) FILTER (value <> '') AS filled_rows,
    coalesce(sum(strlen(value)), 0)::BIGINT AS total_bytes,
    coalesce(max(strlen(value)), 0) AS max_bytes
FROM positions
LEFT JOIN cells ON cells.field_name = positions.field_name
GROUP BY ALL
