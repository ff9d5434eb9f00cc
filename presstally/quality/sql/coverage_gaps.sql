WITH covered AS (
    SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, published_at) AS slot
    FROM archive
    WHERE published_at IS NOT NULL
),
steps AS (
    SELECT slot + INTERVAL 15 MINUTE AS gap_start, lead(slot) OVER (ORDER BY slot) AS gap_end
    FROM covered
)
SELECT *, date_diff('minute', gap_start, gap_end) // 15 AS quarter_hours
FROM steps
WHERE gap_end > gap_start
