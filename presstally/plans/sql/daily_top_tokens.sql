WITH dated_entries AS (
    SELECT
        strftime(published_at, '%Y-%m-%d') AS day,
        unnest(string_split(rtrim(allnames, ';'), ';')) AS entry
    FROM lenient_records
    WHERE published_at IS NOT NULL AND rtrim(allnames, ';') <> ''
),
tokens AS (
    SELECT day, unnest(string_split(rtrim(entry, ','), ',')) AS name
    FROM dated_entries
    WHERE NOT contains(entry, 'Category') AND NOT regexp_full_match(entry, ',+')
)
SELECT
    day, name, count(*) AS mentions,
    row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, name) AS rnk
FROM tokens
WHERE NOT regexp_full_match(name, '[0-9]+')
GROUP BY day, name
QUALIFY rnk <= 10
