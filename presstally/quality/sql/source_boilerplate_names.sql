WITH sourced AS (
    SELECT * FROM cast_members WHERE sourcecommonname IS NOT NULL
),
sizes AS (
    SELECT sourcecommonname, count(DISTINCT row_id) AS source_rows FROM sourced GROUP BY ALL
),
usage AS (
    SELECT
        sourcecommonname,
        name,
        count(*) AS name_rows,
        (sum(count(*)) OVER (PARTITION BY name) - count(*))::BIGINT AS other_rows
    FROM sourced
    GROUP BY sourcecommonname, name
)
SELECT sourcecommonname, name, source_rows, name_rows, other_rows
FROM usage
JOIN sizes USING (sourcecommonname)
WHERE source_rows >= 10 AND 5 * name_rows >= 4 * source_rows
