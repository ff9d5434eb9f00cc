WITH originals AS (
    SELECT row_id
    FROM archive
    QUALIFY len(string_split(rtrim(allnames, ';'), ';')) < 3 OR row_number() OVER (
        PARTITION BY allnames ORDER BY published_at NULLS LAST, pubdate NULLS FIRST
    ) = 1
)
SELECT
    day_key AS day, name, count(*) AS mentions,
    rank() OVER (PARTITION BY day_key ORDER BY count(*) DESC) AS rnk
FROM mention_rows
SEMI JOIN originals USING (row_id)
GROUP BY day_key, name
QUALIFY rnk <= 10
