SELECT gkgrecordid, loaded_at, pubdate, allnames
FROM articles
WHERE gkgrecordid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY gkgrecordid ORDER BY loaded_at, allnames NULLS FIRST, pubdate NULLS FIRST
) = 1
