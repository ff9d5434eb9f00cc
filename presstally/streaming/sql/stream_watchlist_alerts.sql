WITH numbered AS (
    SELECT
        published_on AS day, name, loaded_at,
        row_number() OVER (PARTITION BY published_on, name ORDER BY loaded_at) AS ordinal
    FROM mention_rows
)
SELECT watch_id, day, list_id, watched_name, loaded_at AS alert_at
FROM watchlists
JOIN numbered ON name = watched_name AND ordinal = threshold
WHERE day BETWEEN first_day AND final_day
