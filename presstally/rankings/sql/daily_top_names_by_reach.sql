SELECT
    *,
    row_number() OVER (
        PARTITION BY day ORDER BY sources DESC, documents DESC, mentions DESC, name
    ) AS rnk
FROM (
    SELECT
        day_key AS day,
        name,
        count(DISTINCT sourcecommonname) AS sources,
        count(DISTINCT documentidentifier) AS documents,
        count(*) AS mentions
    FROM mention_rows
    GROUP BY ALL
)
QUALIFY rnk <= 10
