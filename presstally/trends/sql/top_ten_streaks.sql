WITH marked AS (
    SELECT *, (day - 1) IS DISTINCT FROM lag(day) OVER (PARTITION BY name ORDER BY day) AS is_start
    FROM date_ranks
    WHERE rnk <= 10
)
SELECT
    name,
    min(day) AS first_day,
    max(day) AS final_day,
    count(*) AS day_count,
    min(rnk) AS best_rnk,
    sum(mentions)::BIGINT AS mentions
FROM (SELECT *, sum(is_start::INTEGER) OVER (PARTITION BY name ORDER BY day) AS streak FROM marked)
GROUP BY name, streak
