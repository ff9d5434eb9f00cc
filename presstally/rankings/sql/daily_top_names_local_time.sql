WITH zoned AS (
    SELECT time_zone, timezone(time_zone, timezone('UTC', published_at))::DATE AS day, name
    FROM mention_rows,
        unnest(['America/New_York', 'Asia/Kolkata', 'Pacific/Auckland']) AS zones (time_zone)
    WHERE published_at IS NOT NULL
)
SELECT
    time_zone, day, name, count(*) AS mentions,
    rank() OVER (PARTITION BY time_zone, day ORDER BY count(*) DESC) AS rnk
FROM zoned
GROUP BY time_zone, day, name
QUALIFY rnk <= 10
