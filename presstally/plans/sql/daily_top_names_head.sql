SELECT
    day, split_part(entry, ',', 1) AS name, count(*) AS mentions,
    rank() OVER (PARTITION BY day ORDER BY count(*) DESC) AS rnk
FROM (
    SELECT substr(pubdate, 1, 8) AS day, unnest(string_split(rtrim(allnames, ';'), ';')) AS entry
    FROM lenient_records
    WHERE rtrim(allnames, ';') <> ''
)
WHERE NOT contains(entry, 'Category')
GROUP BY day, name
QUALIFY rnk <= 10
