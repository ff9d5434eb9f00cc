SELECT
    day, name, count(*) AS mentions,
    rank() OVER (PARTITION BY day ORDER BY count(*) DESC) AS rnk
FROM (
    SELECT
        substr(pubdate, 1, 8) AS day,
        unnest(string_split(regexp_replace(allnames, ',[0-9]+', '', 'g'), ';')) AS name
    FROM lenient_records
)
WHERE NOT contains(name, 'Category')
GROUP BY day, name
QUALIFY rnk <= 10
