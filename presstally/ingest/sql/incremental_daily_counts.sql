SELECT day_key AS day, name, count(*) AS mentions, max(loaded_at) AS last_loaded_at
FROM mention_rows
GROUP BY ALL
