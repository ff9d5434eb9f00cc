SELECT
    archive.day_key AS day,
    count(DISTINCT row_id) AS article_rows,
    count(DISTINCT row_id) FILTER (allnames IS NOT NULL) AS rows_with_names,
    count(entry) AS entries,
    count(*) FILTER (name = '') AS empty_names,
    count(*) FILTER (contains(name, 'Category')) AS category_names,
    entries - empty_names - category_names AS mentions,
    count(DISTINCT name) FILTER (name <> '' AND NOT contains(name, 'Category')) AS distinct_names
FROM archive
LEFT JOIN list_entries USING (row_id)
GROUP BY day
