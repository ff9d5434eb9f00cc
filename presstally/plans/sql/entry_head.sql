SELECT *, split_part(entry, ',', 1) AS name
FROM (SELECT gkgrecordid, unnest(entries) AS entry FROM trimmed_lists)
