WITH windowed AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, published_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        name
    FROM mention_rows
    WHERE published_at IS NOT NULL
)
SELECT
    window_start, name, count(*) AS mentions,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, name) AS rnk
FROM windowed
GROUP BY window_start, name
QUALIFY rnk <= 10
