WITH watched_days AS (
    SELECT
        watch_id, list_id, watched_name,
        first_day + unnest(range(final_day - first_day + 1))::INTEGER AS day
    FROM watchlists
    WHERE watched_name IS NOT NULL
)
SELECT
    watch_id, day, list_id, watched_name,
    coalesce(uses, 0) AS mentions,
    rnk,
    coalesce(uses, 0) / total AS share
FROM watched_days
LEFT JOIN (
    SELECT day, name AS watched_name, mentions AS uses, rnk FROM date_ranks
) USING (day, watched_name)
LEFT JOIN (SELECT day, sum(mentions) AS total FROM date_ranks GROUP BY day) USING (day)
