WITH countries AS (
    SELECT DISTINCT row_id, split_part(unnest(string_split(v2locations, ';')), '#', 3) AS country
    FROM archive
)
SELECT
    day_key AS day, country, name, count(*) AS mentions,
    row_number() OVER (PARTITION BY day_key, country ORDER BY count(*) DESC, name) AS rnk
FROM mention_rows
JOIN countries USING (row_id)
WHERE country <> ''
GROUP BY day_key, country, name
QUALIFY rnk <= 10
