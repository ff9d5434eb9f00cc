WITH pickups AS (
    SELECT name, published_on AS day, sourcecommonname, min(published_at) AS picked_up
    FROM mention_rows
    WHERE published_at IS NOT NULL AND sourcecommonname IS NOT NULL
    GROUP BY ALL
), delays AS (
    SELECT sourcecommonname, date_diff('second', min(picked_up) OVER that_day, picked_up) AS delay
    FROM pickups today
    WHERE NOT EXISTS (FROM pickups WHERE name = today.name AND day = today.day - 1)
    WINDOW that_day AS (PARTITION BY name, day)
    QUALIFY count(*) OVER that_day >= 3
)
SELECT
    sourcecommonname,
    count(*) AS breaks,
    count(*) FILTER (delay = 0) AS firsts,
    median(delay) AS median_delay
FROM delays
GROUP BY sourcecommonname
