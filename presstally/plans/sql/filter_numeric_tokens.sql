SELECT *
FROM (SELECT day, unnest(flatten(parts)) AS token FROM trimmed_lists)
WHERE NOT regexp_full_match(token, '[0-9]+')
