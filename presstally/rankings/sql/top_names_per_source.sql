SELECT
    sourcecommonname,
    name,
    count(*) AS mentions,
    count(*) / sum(count(*)) OVER (PARTITION BY sourcecommonname) AS share,
    row_number() OVER (PARTITION BY sourcecommonname ORDER BY count(*) DESC, name) AS rnk
FROM mention_rows
GROUP BY sourcecommonname, name
QUALIFY rnk <= 10
