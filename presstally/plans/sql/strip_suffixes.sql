SELECT gkgrecordid, regexp_replace(allnames, ',[0-9]+', '', 'g') AS stripped
FROM articles
WHERE allnames IS NOT NULL
