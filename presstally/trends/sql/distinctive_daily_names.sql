WITH scored AS (
    SELECT
        day, name, mentions, name_days,
        mentions * ln((SELECT count(DISTINCT day) FROM date_ranks) / name_days) AS score
    FROM date_ranks
    JOIN (SELECT name, count(*) AS name_days FROM date_ranks GROUP BY name) USING (name)
)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY round(score, 9) DESC, name) AS rnk
FROM scored
WHERE score > 0
QUALIFY rnk <= 10
