WITH stored AS (
    SELECT gkgrecordid, pubdate, allnames FROM newest_rows WHERE gkgrecordid IS NOT NULL
),
incoming AS (
    SELECT gkgrecordid, pubdate, allnames
    FROM strict_records
    WHERE gkgrecordid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gkgrecordid ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, if(gkgrecordid IN (SELECT gkgrecordid FROM stored), 'replaced', 'inserted') AS outcome
FROM incoming
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (gkgrecordid)
