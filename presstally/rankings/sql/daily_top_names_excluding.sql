SELECT
    day_key AS day, name, count(*) AS mentions,
    rank() OVER (PARTITION BY day_key ORDER BY count(*) DESC) AS rnk
FROM list_entries
WHERE name <> '' AND NOT EXISTS (
    SELECT 1
    FROM excluded_terms
    WHERE term <> '' AND if(whole_name, name = term, contains(name, term))
)
GROUP BY day_key, name
QUALIFY rnk <= 10
