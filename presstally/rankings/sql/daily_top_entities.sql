WITH lists AS (
    SELECT
        day_key AS day,
        unnest(['person', 'organization', 'theme', 'place']) AS kind,
        unnest([v2persons, v2organizations, v2themes, v2locations]) AS packed
    FROM archive
),
tagged AS (
    SELECT
        kind,
        day,
        if(kind = 'place', split_part(entry, '#', 2), split_part(entry, ',', 1)) AS name
    FROM (SELECT kind, day, unnest(string_split(packed, ';')) AS entry FROM lists)
)
SELECT
    kind, day, name, count(*) AS mentions,
    rank() OVER (PARTITION BY kind, day ORDER BY count(*) DESC) AS rnk
FROM tagged
WHERE name <> ''
GROUP BY kind, day, name
QUALIFY rnk <= 10
