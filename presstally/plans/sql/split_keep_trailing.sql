SELECT gkgrecordid, to_json(string_split(allnames, ';'))::VARCHAR AS entries
FROM articles
WHERE allnames IS NOT NULL
