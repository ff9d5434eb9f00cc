SELECT
    theme, name, count(*) AS mentions,
    row_number() OVER (PARTITION BY theme ORDER BY count(*) DESC, name) AS rnk
FROM mention_rows
JOIN (
    SELECT DISTINCT row_id, unnest(string_split(themes, ';')) AS theme FROM archive
) USING (row_id)
WHERE theme <> ''
GROUP BY theme, name
QUALIFY rnk <= 10
